import os

import oracle
import pytest
from rinkgraph.plans import catalogue
from rinkgraph.sources.raw import read_season_records

LINES = "player_id long, league string, league_year string, team_name string, gp long, p long"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def seasons(spark):
    return spark.createDataFrame([
        (1, "NHL", "2001-02", "Ducks", 10, 5),
        (1, "NHL", "2001-02", "Ducks", 10, 5),      # the same line again counts once
        (1, "AHL", "2001-02", "Gulls", 10, 15),
        (1, "NHL", " 2002-03", "ducks ", 20, 20),
        (1, "NHL", "2005-06", None, 10, 0),
        (1, "NHL", "unknown", "Ducks", 10, 9),      # no year
        (1, "NHL", "2006-07", "Ducks", 0, 0),       # no games
        (2, "NHL", "2002-03", "Stars", 4, None),
    ], LINES)


def test_match_summary_adds_up(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    found = catalogue.match_summary(spark, tables).first()
    assert found.by_id + found.by_name == found.high + found.medium + found.low == found.players - found.unmatched
    by_id = catalogue.enrich_player_graph(spark, tables).first()
    assert (found.high, found.players, found.by_id) == (found.by_id, by_id.players, by_id.by_id)
