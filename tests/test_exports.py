"""CSV exports: what arrives from files with every awkward kind of cell.  All cells are made up."""

import csv

import pytest

from rinkgraph.plans.catalogue import ingest_csv_exports
from rinkgraph.sources.raw import MissingInputError, read_export, read_player_records, read_season_records

PLAYERS = [
    ["PLAYER_ID", "LAST_NAME", "PLACE_OF_BIRTH", "HEIGHT_CM"],
    ["1", 'O"Neil, "Jr"', "Two\nlines, \\one\\ place", "183.0"],
    ["2", "  Ærø\t", "C:\\", "6'1\""],
    ["3", "#1", "\r\nx", ""],
    ["9007199254740993.0", "NA", "line\rend", "abc"],
    ["junk", "", " ", "NA"],
]
SEASONS = [["+/-", "PPG", "LEAGUE", "LEAGUE_YEAR", "PLAYER_ID"], ["-3", "0.5", "A", "2001-2002", "1"], ["-", "x", "A\nB", "2001-2002", "2"], ["", "", "A", "", "2"]]


def write(path, rows, end="\n"):
    with open(path, "w", encoding="ISO-8859-1", newline="") as file:
        csv.writer(file, lineterminator=end).writerows(rows)
    return str(path)


@pytest.fixture
def exports(scratch_dir):
    return write(f"{scratch_dir}/players.csv", PLAYERS), write(f"{scratch_dir}/seasons.csv", SEASONS)


def test_cells_arrive_unchanged(spark, exports):
    for path, rows in zip(exports, (PLAYERS, SEASONS), strict=True):
        got = read_export(spark, path)
        assert got.columns == rows[0]
        assert [[cell or "" for cell in r] for r in got.collect()] == rows[1:]


def test_files_with_windows_line_ends(spark, scratch_dir):
    got = read_export(spark, write(f"{scratch_dir}/players.csv", PLAYERS, "\r\n"))
    assert [[cell or "" for cell in r] for r in got.collect()] == [[c.replace("\r\n", "\n") for c in r] for r in PLAYERS[1:]]


def test_typed_records(spark, exports):
    players = {r.player_id: r for r in read_player_records(spark, exports[0]).collect()}
    assert sorted(players) == [1, 2, 3, 9007199254740993]
    assert (players[1].height_cm, players[2].height_cm, players[1].nationality, players[2].last_name) == (183, None, None, "Ærø")
    assert [(r.player_id, r.plus_minus, r.gp) for r in read_season_records(spark, exports[1]).orderBy("player_id").collect()] == [(1, -3, None), (2, None, None)]


def test_column_report(spark, exports):
    got = {(r.export, r.column_name): tuple(r)[2:] for r in ingest_csv_exports(spark, *exports).collect()}
    assert got == {
        ("player_dim", "PLAYER_ID"): (5, 5, 5, 1), ("player_dim", "LAST_NAME"): (5, 3, 3, 0), ("player_dim", "PLACE_OF_BIRTH"): (5, 5, 5, 0),
        ("player_dim", "HEIGHT_CM"): (5, 3, 3, 2), ("player_stats", "+/-"): (3, 2, 2, 1), ("player_stats", "PPG"): (3, 2, 2, 1),
        ("player_stats", "LEAGUE"): (3, 3, 2, 0), ("player_stats", "LEAGUE_YEAR"): (3, 2, 1, 0), ("player_stats", "PLAYER_ID"): (3, 3, 2, 0)}


def test_missing_export_is_named(spark, exports, scratch_dir):
    with pytest.raises(MissingInputError, match="absent.csv"):
        ingest_csv_exports(spark, exports[0], f"{scratch_dir}/absent.csv")
