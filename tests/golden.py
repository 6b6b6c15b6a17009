"""A tiny hand-checked set of input tables, written as Parquet for the catalogue jobs.

All names and numbers are made up for the tests.  The rows pin the surprising
cases: a player id written as text with junk, a missing first name, a
position suffix, a league spelled two ways, a stat node built from two lines
with different values, a season line without a season, and a returning club
stint.
"""

from __future__ import annotations

import json

PLAYER_COLUMNS = "PLAYER_ID string, FIRST_NAME string, LAST_NAME string, DATE_OF_BIRTH string, NATIONALITY string, " \
                 "HEIGHT_CM string"
PLAYERS = [
    ("1", "Ada", "Orr", "1985-03-02", "Canada/USA", "183.0"),
    ("2", "Léo", "Morris (C)", "1980-07-09", "UK", None),
    ("3", None, "Kim", None, None, None),
    (None, "No", "Id", None, None, None),
]

STAT_COLUMNS = "PLAYER_ID string, LEAGUE string, LEAGUE_YEAR string, GP string, G string, P string, PPG string"
STATS = [
    ("1", "NHL", "2011-2012", "40", "10", "20", "0.5"),
    ("1", "NHL", "2011-2012", "30", "10", "60", "2.0"),
    ("1", "AHL", "2012-2013", "10", "-", "5", "0.5"),
    ("1", "NHL", "2013-2014", "5", "0", "0", "0.0"),
    ("2", "Liga A", "2010-2011", "20", "1", "2", "0.1"),
    ("2", "Liga-A", "2011-2012", "20", "2", "4", "0.2"),
    ("9", "NHL", "2011-2012", "1", "1", "3", "3.0"),
    ("2", "SHL", None, "7", "0", "0", "0.0"),
]

ENTITY_COLUMNS = ("wikidata_uri", "label", "label_norm", "birthdate", "ep_id", "nationality", "photo",
                  "wikipedia_en", "alt_labels", "teams")
ENTITIES = [(
    "http://kb.example.org/entity/Q1", "Ada Orr", "ada orr", "1985-03-02", "1.0", "Canada", "",
    "https://en.encyclopedia.example.org/wiki/Ada_Orr", "[]",
    json.dumps([{"name": "North Club", "start": "", "end": ""},
                {"name": "North Club", "start": "2011-09-01", "end": ""}]),
)]


def write_tables(spark, folder: str) -> str:
    spark.createDataFrame(PLAYERS, PLAYER_COLUMNS).coalesce(1).write.parquet(f"{folder}/player_dim.parquet")
    spark.createDataFrame(STATS, STAT_COLUMNS).coalesce(1).write.parquet(f"{folder}/player_stats.parquet")
    schema = ", ".join(f"{c} string" for c in ENTITY_COLUMNS)
    spark.createDataFrame(ENTITIES, schema).coalesce(1).write.parquet(f"{folder}/entity_cache.parquet")
    return folder
