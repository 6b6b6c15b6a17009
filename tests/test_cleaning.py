"""Cell rules, name keys, nationality tokens and name similarity on small made-up values."""

import pytest

from rinkgraph.functions import names, similarity, text
from rinkgraph.operators import linking


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("value, expected", [
    (" 12.0 ", 12), ("-3.7", -3), ("1e3", 1000), ("-", None), ("--", None), ("NA", None), ("6'1\"", None),
    ("NaN", None), ("Infinity", None), ("1d", None), ("\t9678.0　", 9678), ("", None), (None, None),
])
def test_integer_reading(spark, value, expected):
    assert one(spark, text.to_integer("v"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("  a b\t", "a b"), ("　x\xa0", "x"), ("\x1cq\x85", "q"), ("   ", ""), ("NA", None), (" NA", "NA"),
])
def test_trim_matches_python_strip_and_missing_tokens(spark, value, expected):
    assert one(spark, text.clean_text("v"), value) == expected


@pytest.mark.parametrize("value, expected", [("Liga A ", "Liga_A"), ("Liga-A", "Liga_A"), (" 2011-12", "2011_12")])
def test_slug(spark, value, expected):
    assert one(spark, text.slug("v"), value) == expected


@pytest.mark.parametrize("value, expected", [("9678.0", "9678"), ("12.9", "12"), (" abc ", "abc"), ("", None)])
def test_standard_id(spark, value, expected):
    assert one(spark, text.standard_id("v"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("+1961-01-26T00:00:00Z", "1961-01-26"), ("1961-00-00T00:00:00Z", "1961-00-00"), ("1961", None)])
def test_standard_date(spark, value, expected):
    assert one(spark, text.standard_date("v"), value) == expected


def test_name_key_drops_position_and_accents(spark):
    df = spark.createDataFrame([("Léo", "Morris (C)"), ("Ann", "Lee (c)"), (None, " Øst (LW/RW) "),
                                ("Æsa", "Groß")], "f string, l string")
    got = [r.k for r in df.select(names.player_name_key("f", "l").alias("k")).collect()]
    assert got == ["leo morris", "ann lee (c)", "nan ost", "aesa gross"]


def test_nationality_tokens(spark):
    df = spark.createDataFrame([("Canada/USA",), ("Canada/",), ("nan",), ("  None ",), (None,), ("UK",)], "v string")
    got = [r.t for r in df.select(linking.nationality_tokens("v").alias("t")).collect()]
    assert got == [["canada", "usa", "united states", "united states of america"], ["canada", ""], [], [], [],
                   ["uk", "united kingdom"]]


def brute_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_token_sort_ratio_examples(spark):
    df = spark.createDataFrame([("orr bob", "bobby orr"), ("jon doe", "jonathan doe"), ("", "")], "a string, b string")
    got = [round(r.s, 2) for r in df.select(similarity.sorted_token_ratio("a", "b").alias("s")).collect()]
    assert got == [87.5, 73.68, 0.0]


def test_lcs_matches_brute_force():
    import random
    rng = random.Random(7)
    a = ["".join(rng.choice("abcé ") for _ in range(rng.randint(0, 30))) for _ in range(300)]
    b = ["".join(rng.choice("abcé ") for _ in range(rng.randint(0, 30))) for _ in range(300)]
    assert similarity.lcs_lengths(a, b).tolist() == [brute_lcs(x, y) for x, y in zip(a, b)]
