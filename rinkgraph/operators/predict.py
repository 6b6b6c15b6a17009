"""Career-continuation model: graph features, cohort, split, forest and reports.

Features come from the graph's career-stat nodes.  A node can hold several
values per measure and a season node several year texts, and the question is
defined over every combination of them; instead of materializing that
product, each node's values are reduced to (count, sum, max) first and the
products are taken arithmetically, which gives the same sums and maxima.

The split is exact and reproducible at any size: rows are ranked inside
(label, hash bucket) and bucket offsets come from a small table of counts, so
no window ever holds a whole class.  The forest is Spark MLlib's, trained on a
fixed partitioning so one seed always gives one model.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkgraph.functions import sqltext
from rinkgraph.session import new_run_dir
from rinkgraph.functions.text import leading_int
from rinkgraph.operators.patterns import edges, named_players, numbers, values
from rinkgraph.vocab import DEFAULT_VOCAB, Vocabulary

FEATURES = ("numSeasons", "maxPPG", "avgPPG", "totalGP", "maxGoals", "maxPoints", "ageAtCutoff", "careerLength",
            "playedNHL", "nationalityEnc")
GROUP = ("pid", "name", "birthDate", "nationality")
COHORT_COLUMNS = GROUP + ("numSeasons", "maxPPG", "avgPPG", "totalGP", "maxGoals", "maxPoints", "ageAtCutoff",
                          "careerLength", "playedNHL", "nationalityEnc", "label")
DEFAULT_CUTOFF = 2013
FORECAST_CUTOFF = 2025
COHORT_AGES = (25, 35)


class CohortTooSmallError(ValueError):
    """The cohort left after filtering is too small to train on."""


def _stat_seasons(g: DataFrame, v: Vocabulary) -> DataFrame:
    """(player, stats, y): each stat node of a player with each year text of its season."""
    return (
        edges(g, v.o("hasStats"), "player", "stats")
        .join(edges(g, v.o("inSeason"), "stats", "season"), "stats")
        .join(values(g, v.o("seasonYear"), "season", "y"), "season")
        .select("player", "stats", "y")
    )


def _measure(g: DataFrame, v: Vocabulary, prop: str, alias: str, cast: str) -> DataFrame:
    return numbers(g, v.o(prop), "stats", alias, cast).groupBy("stats").agg(
        F.count(F.lit(1)).alias(f"n_{alias}"), F.max(alias).alias(f"max_{alias}"), F.sum(alias).alias(f"sum_{alias}"))


def _at_least_one(n: str) -> F.Column:
    """Number of solutions an optional value contributes: its value count, or 1 when unbound."""
    return F.greatest(F.coalesce(F.col(n), F.lit(0)), F.lit(1))


def career_nodes(g: DataFrame, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """One row per stat node of a player: its year texts, leagues, and count, maximum and sum of each measure.

    This is all that features of any cutoff need of the seasons, and far
    smaller than the graph: write it when several cutoffs are asked for.
    """
    years = _stat_seasons(g, v).groupBy("player", "stats").agg(F.collect_list("y").alias("years"))
    leagues = edges(g, v.o("inLeague"), "stats", "league").groupBy("stats").agg(F.collect_set("league").alias("leagues"))
    nodes = years.join(leagues, "stats", "left")
    for prop, alias, cast in (("pointsPerGame", "ppg", "double"), ("gamesPlayed", "gp", "bigint"),
                              ("goals", "goals", "bigint"), ("points", "points", "bigint")):
        nodes = nodes.join(_measure(g, v, prop, alias, cast), "stats", "left")
    return nodes.drop("stats")


def career_aggregates(g: DataFrame, cutoff: int = DEFAULT_CUTOFF, v: Vocabulary = DEFAULT_VOCAB,
                      nodes: DataFrame | None = None) -> DataFrame:
    """Per (pid, name, birthDate, nationality): career measures over seasons before ``cutoff``.

    A season is before the cutoff when the first four characters of its year
    text compare lower than the cutoff as text.  ``totalGP`` counts each games
    value once per combination of the node's year texts and its other
    measures' values, exactly as a join of all the patterns would.  ``nodes``
    is the result of `career_nodes`, if it is at hand.
    """
    nodes = career_nodes(g, v) if nodes is None else nodes
    nodes = nodes.withColumn("years", F.filter("years", lambda y: F.substring(y, 1, 4) < F.lit(str(cutoff)))).where(F.size("years") > 0).select(
        "*", F.size("years").alias("n_y"), F.array_min("years").alias("first"), F.array_max("years").alias("last"))
    games = (F.coalesce(F.col("sum_gp"), F.lit(0)) * F.col("n_y") * _at_least_one("n_ppg")
             * _at_least_one("n_goals") * _at_least_one("n_points"))
    per_player = nodes.groupBy("player").agg(
        F.count(F.lit(1)).alias("numSeasons"),
        F.max(F.coalesce("max_ppg", F.lit(0.0))).alias("maxPPG"),
        F.sum(games).cast("bigint").alias("totalGP"),
        F.max(F.coalesce("max_goals", F.lit(0))).cast("bigint").alias("maxGoals"),
        F.max(F.coalesce("max_points", F.lit(0))).cast("bigint").alias("maxPoints"),
        F.min("first").alias("firstSeason"),
        F.max("last").alias("lastSeason"),
    )
    people = (
        named_players(g, v.o("Player"))
        .join(values(g, v.o("birthDate"), "player", "birthDate"), "player", "left")
        .join(values(g, v.o("nationality"), "player", "nationality"), "player", "left")
    )
    prefix = v.r("player_")
    return people.join(per_player, "player").select(
        _local(F.col("player"), prefix).alias("pid"),
        "name", "birthDate", "nationality", "numSeasons", "maxPPG", "totalGP", "maxGoals", "maxPoints",
        "firstSeason", "lastSeason",
    )


def _local(node: F.Column, prefix: str) -> F.Column:
    """The part of a node IRI after its namespace and class prefix."""
    return F.substr(node, F.lit(len(prefix) + 1))


def career_flags(g: DataFrame, cutoff: int = DEFAULT_CUTOFF, league: str | None = None,
                 v: Vocabulary = DEFAULT_VOCAB, nodes: DataFrame | None = None) -> DataFrame:
    """Per player, from one pass over its stat nodes and season years.

    ``playedNHL``: a stat node in ``league`` (a league node IRI, default the
    NHL node) in a season before the cutoff.  ``label``: a stat node in a
    season starting in or after the cutoff year.  ``nodes`` is the result of
    `career_nodes`, if it is at hand.
    """
    league = league or v.r("league_NHL")
    nodes = career_nodes(g, v) if nodes is None else nodes
    before = F.exists("years", lambda y: F.substring(y, 1, 4) < F.lit(str(cutoff)))
    later = F.exists("years", lambda y: F.substring(y, 1, 4) >= F.lit(str(cutoff)))
    return nodes.groupBy("player").agg(
        F.max((before & F.array_contains("leagues", league)).cast("int")).alias("playedNHL"),
        F.max(later.cast("int")).alias("label"),
    )


def nationality_codes(df: DataFrame) -> DataFrame:
    """0-based rank of each distinct nationality text in ascending order.

    The texts are free, so they are ranked among those with the same first
    three characters and moved up by the number of texts that sort before.
    """
    texts = df.select("nationality").distinct().withColumn("head", F.substring("nationality", 1, 3))
    before = texts.groupBy("head").agg(F.count(F.lit(1)).alias("n")).select(
        "head", (F.sum("n").over(Window.orderBy("head")) - F.col("n")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("head").orderBy("nationality")) - 1 + F.col("before")
    return texts.join(before, "head").select("nationality", rank.cast("int").alias("nationalityEnc"))


def career_feature_rows(g: DataFrame, cutoff: int = DEFAULT_CUTOFF, min_seasons: int = 2, v: Vocabulary = DEFAULT_VOCAB,
                        nodes: DataFrame | None = None) -> DataFrame:
    """Career aggregates, derived features, league experience and label of players of any age, with their last season."""
    agg = career_aggregates(g, cutoff, v, nodes).where(F.col("numSeasons") >= min_seasons)
    prefix = v.r("player_")
    flags = career_flags(g, cutoff, None, v, nodes).select(
        _local(F.col("player"), prefix).alias("pid"), F.col("playedNHL").alias("nhl"), F.col("label").alias("cont"))
    first, last = leading_int("firstSeason"), leading_int("lastSeason")
    return (
        agg.withColumn("nationality", F.coalesce("nationality", F.lit("Unknown")))
        .join(flags, "pid", "left")
        .select(
            *GROUP, "numSeasons", "maxPPG",
            (F.col("maxPPG") / F.col("numSeasons")).alias("avgPPG"),
            "totalGP", "maxGoals", "maxPoints",
            (F.lit(cutoff) - leading_int("birthDate")).cast("bigint").alias("ageAtCutoff"),
            F.coalesce(last - first, F.lit(0)).cast("bigint").alias("careerLength"),
            F.coalesce("nhl", F.lit(0)).cast("int").alias("playedNHL"),
            F.coalesce("cont", F.lit(0)).cast("int").alias("label"), "lastSeason",
        )
    )


def labelled_cohort(rows: DataFrame, ages: tuple[int, int] = COHORT_AGES) -> DataFrame:
    """Feature rows of the asked ages with their nationality's code; the codes count players of all ages."""
    return rows.join(nationality_codes(rows), "nationality").where(F.col("ageAtCutoff").between(*ages)).select(*COHORT_COLUMNS)


def checked_cohort(cohort: DataFrame, min_rows: int = 50) -> DataFrame:
    """The cohort, or an error if it is too small to train on."""
    n = cohort.count()
    if n < min_rows:
        raise CohortTooSmallError(f"cohort has {n} rows, fewer than the {min_rows} needed to train")
    return cohort


def career_feature_table(g: DataFrame, cutoff: int = DEFAULT_CUTOFF, min_seasons: int = 2, ages=COHORT_AGES,
                         min_rows: int = 50, v: Vocabulary = DEFAULT_VOCAB, check: bool = True) -> DataFrame:
    """The labelled cohort: career aggregates, derived features, league experience and label."""
    table = labelled_cohort(career_feature_rows(g, cutoff, min_seasons, v), ages)
    return checked_cohort(table, min_rows) if check else table


def active_players(rows: DataFrame, codes: DataFrame, cutoff: int, ages: tuple[int, int] = COHORT_AGES) -> DataFrame:
    """Feature rows of players whose last season began in the year before ``cutoff``, ready to score.

    ``codes`` are the nationality codes that the model was trained with; a
    nationality it has not seen gets -1.
    """
    active = F.substring("lastSeason", 1, 4) == F.lit(str(cutoff - 1))
    return rows.where(active & F.col("ageAtCutoff").between(*ages)).join(codes, "nationality", "left").select(
        *GROUP, *(c for c in FEATURES if c != "nationalityEnc"), F.coalesce("nationalityEnc", F.lit(-1)).alias("nationalityEnc"))


# ------------------------------------------------------------------ split

SPLIT_BUCKETS = 256


def _split_hash(seed: int) -> F.Column:
    key = F.concat_ws("\u0001", F.lit(str(seed)), *[F.coalesce(F.col(c), F.lit("\u0000")) for c in GROUP])
    return F.md5(key)


def test_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per label: ceil(test_size * n) in total, shared by largest remainder.

    Each label gets the floor of its exact share; the rows still missing go to
    the labels with the largest fractional parts (ties to the smaller label),
    so every label's quota is within one row of its exact share.
    """
    n = sum(counts.values())
    total = math.ceil(round(test_size * n, 9))
    exact = {k: test_size * c for k, c in counts.items()}
    quotas = {k: math.floor(round(x, 9)) for k, x in exact.items()}
    rest = total - sum(quotas.values())
    for k in sorted(counts, key=lambda k: (-(exact[k] - quotas[k]), k))[:max(rest, 0)]:
        quotas[k] += 1
    return quotas


def stratified_split(cohort: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train' or 'test'): an exact, seeded, stratified split.

    Rows are ordered inside each label by an MD5 hash of the seed and the row
    key, so the split does not depend on row order or partitioning.  Ranks are
    computed inside (label, hash bucket) windows plus bucket offsets, so the
    work spreads over many tasks.
    """
    h = cohort.withColumn("_h", _split_hash(seed)).withColumn(
        "_bucket", F.conv(F.substring("_h", 1, 2), 16, 10).cast("int"))
    buckets = h.groupBy("label", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = buckets.select(
        "label", "_bucket",
        (F.sum("_n").over(Window.partitionBy("label").orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    counts = {r["label"]: r["n"] for r in buckets.groupBy("label").agg(F.sum("_n").alias("n")).collect()}
    quotas = test_quotas(counts, test_size)
    quota = F.lit(0)
    for label, q in quotas.items():
        quota = F.when(F.col("label") == label, F.lit(q)).otherwise(quota)
    rank = F.row_number().over(Window.partitionBy("label", "_bucket").orderBy("_h")) + F.col("_offset")
    return (
        h.join(offsets, ["label", "_bucket"])
        .withColumn("split", F.when(rank <= quota, F.lit("test")).otherwise(F.lit("train")))
        .select(*cohort.columns, "split")
    )


# ------------------------------------------------------------------ model

def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights n / (2 * n_class) per label."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_class"))
    total = F.sum("n_class").over(Window.partitionBy(F.lit(1)))
    return counts.select("label", (total / (F.lit(2.0) * F.col("n_class"))).alias("weight"))


def _feature_frame(df: DataFrame) -> DataFrame:
    """Adds the model inputs ``f_<feature>`` as doubles, missing values as 0."""
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}") for c in FEATURES])


def train_classifier(train: DataFrame, trees: int = 200, depth: int = 8, seed: int = 42,
                     path: str | None = None) -> PipelineModel:
    """Random forest on the ten features, classes balanced by weight.

    Three features are tried per split (the integer square root of ten).  The
    input is hash-partitioned by its key and sorted inside each partition, so
    the trees depend only on the rows, the seed and the number of partitions,
    which follows the session's shuffle settings.  The fitted model is saved
    under ``path`` (default: a fresh folder in the checkpoint root) and
    reopened from there; the reopened model carries no training summary, whose
    session reference would otherwise make scoring tasks unserializable.
    """
    rows = (
        _feature_frame(train).join(class_weights(train), "label")
        .repartition(*GROUP).sortWithinPartitions(*GROUP)
        .withColumn("label_d", F.col("label").cast("double"))
    )
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES], outputCol="features")
    # Node ids are cached between levels and up to 1 GB of split statistics per executor is gathered per pass,
    # so a deep forest needs fewer passes over the rows.
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label_d", weightCol="weight", numTrees=trees, maxDepth=depth, seed=seed,
        featureSubsetStrategy=str(math.isqrt(len(FEATURES))), impurity="gini", cacheNodeIds=True,
        maxMemoryInMB=1024)
    model = Pipeline(stages=[assembler, forest]).fit(rows)
    path = path or new_run_dir(train.sparkSession, "model")
    model.write().save(path)
    return PipelineModel.load(path)


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with prob_continue and predicted (prob > 0.5)."""
    prob = vector_to_array(F.col("probability"))[1]
    return model.transform(_feature_frame(rows)).select(*rows.columns, prob.alias("prob_continue")).withColumn(
        "predicted", (F.col("prob_continue") > 0.5).cast("int"))


def score_players(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Test rows with prob_continue, predicted (prob > 0.5) and correct."""
    return forecast(model, test.drop("split")).withColumn("correct", (F.col("predicted") == F.col("label")).cast("int"))


def calibrated(held_out: DataFrame, scored: DataFrame) -> DataFrame:
    """Both tables' rows with ``calibrated``, and part 'calibration' or 'test'.

    Isotonic regression of label on prob_continue over ``held_out`` alone: the
    non-decreasing steps closest to what happened.  Rows of ``scored`` get the
    value of their probability, or one between those of its neighbours.
    """
    columns = [*GROUP, "label", "prob_continue"]
    steps = IsotonicRegression(featuresCol="prob_continue", labelCol="label_d", predictionCol="calibrated").fit(
        held_out.withColumn("label_d", F.col("label").cast("double")))
    rows = held_out.select(*columns, F.lit("calibration").alias("part")).unionByName(scored.select(*columns, F.lit("test").alias("part")))
    return steps.transform(rows).select(*GROUP, "part", "label", "prob_continue", "calibrated")


def reliability(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Per tenth of the probability scale, before and after calibration: rows, mean probability, and share that continued."""
    both = F.array(*(F.struct(F.lit(name).alias("probability"), F.col(name).alias("value")) for name in ("prob_continue", "calibrated")))
    return rows.select("label", F.inline(both)).groupBy("probability", F.least(F.floor(F.col("value") * bins), F.lit(bins - 1)).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("value").alias("expected"), F.avg("label").alias("continued"))


def feature_importance(model: PipelineModel, spark) -> DataFrame:
    """The ten features ranked by impurity importance (ties by name)."""
    forest = model.stages[-1]
    weights = forest.featureImportances.toArray().tolist()
    rows = spark.createDataFrame([(f, float(w)) for f, w in zip(FEATURES, weights)], "feature string, importance double")
    return rows.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))


# ------------------------------------------------------------------ reports

def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts per (label, predicted), empty cells included as 0."""
    counts = scored.agg(*[
        F.count_if((F.col("label") == a) & (F.col("predicted") == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)
    ])
    cells = F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted"), F.col(f"c{a}{b}").alias("count"))
        for a in (0, 1) for b in (0, 1)
    ])
    return counts.select(F.inline(cells))


def _ratio(a: F.Column, b: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    t = scored.agg(*[
        F.count_if((F.col("label") == c) & (F.col("predicted") == c)).alias(f"tp{c}") for c in (0, 1)
    ], *[
        F.count_if(F.col("predicted") == c).alias(f"pred{c}") for c in (0, 1)
    ], *[
        F.count_if(F.col("label") == c).alias(f"sup{c}") for c in (0, 1)
    ], F.count(F.lit(1)).alias("n"), F.count_if(F.col("correct") == 1).alias("right"))
    per_class = []
    for c in (0, 1):
        p = _ratio(F.col(f"tp{c}"), F.col(f"pred{c}"))
        r = _ratio(F.col(f"tp{c}"), F.col(f"sup{c}"))
        per_class.append((p, r, _ratio(2 * p * r, p + r), F.col(f"sup{c}")))
    acc = _ratio(F.col("right"), F.col("n"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    (p0, r0, f0, s0), (p1, r1, f1, s1) = per_class
    n = F.col("n")

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return t.select(F.inline(rows))


def top_predictions(scored: DataFrame, limit: int = 30) -> DataFrame:
    return scored.orderBy(F.col("prob_continue").desc(), "name", "pid").limit(limit).select(
        "name", "ageAtCutoff", "playedNHL", "maxPPG", "prob_continue", "predicted", "label", "correct")


def surprises(scored: DataFrame, limit: int = 10) -> DataFrame:
    return scored.where(F.col("correct") == 0).orderBy(F.col("prob_continue").desc(), "name", "pid").limit(
        limit).select("name", "predicted", "label", "maxPPG", "ageAtCutoff", "prob_continue")


def _career_aggregates_sql(cutoff: int = DEFAULT_CUTOFF) -> str:
    """Reference SQL (DuckDB, over the raw tables as views) of ``career_aggregates``."""
    league, year = sqltext.present("LEAGUE"), sqltext.present("LEAGUE_YEAR")
    seasons, players = sqltext.season_rows(), sqltext.player_rows()
    lk, yk = sqltext.slug("league"), sqltext.slug("league_year")

    def measure(column: str, name: str) -> str:
        return (f"{name} AS (SELECT player_id, lk, yk, count(*) AS n, max(v) AS mx, sum(v) AS sm FROM "
                f"(SELECT DISTINCT player_id, {lk} AS lk, {yk} AS yk, {column} AS v FROM {seasons} "
                f"WHERE {column} IS NOT NULL) GROUP BY ALL)")

    return f"""
WITH years AS (SELECT DISTINCT {sqltext.slug('L')} AS lk, {sqltext.slug('Y')} AS yk, Y AS y
               FROM (SELECT {league} AS L, {year} AS Y FROM player_stats) WHERE L IS NOT NULL AND Y IS NOT NULL),
nodes AS (SELECT DISTINCT player_id, {lk} AS lk, {yk} AS yk FROM {seasons}),
ny AS (SELECT player_id, lk, yk, count(*) AS n_y, min(y) AS first, max(y) AS last
       FROM nodes JOIN years USING (lk, yk) WHERE substr(y, 1, 4) < '{cutoff}' GROUP BY ALL),
{measure('ppg', 'm_ppg')}, {measure('gp', 'm_gp')}, {measure('g', 'm_g')}, {measure('p', 'm_p')},
per_player AS (
  SELECT player_id, count(*) AS numSeasons, max(coalesce(m_ppg.mx, 0)) AS maxPPG,
         sum(coalesce(m_gp.sm, 0) * n_y * greatest(coalesce(m_ppg.n, 0), 1) * greatest(coalesce(m_g.n, 0), 1)
             * greatest(coalesce(m_p.n, 0), 1)) AS totalGP,
         max(coalesce(m_g.mx, 0)) AS maxGoals, max(coalesce(m_p.mx, 0)) AS maxPoints,
         min(first) AS firstSeason, max(last) AS lastSeason
  FROM ny LEFT JOIN m_ppg USING (player_id, lk, yk) LEFT JOIN m_gp USING (player_id, lk, yk)
  LEFT JOIN m_g USING (player_id, lk, yk) LEFT JOIN m_p USING (player_id, lk, yk) GROUP BY player_id),
p AS (SELECT * FROM {players}),
names AS (SELECT DISTINCT player_id, coalesce(first_name, 'nan') || ' ' || coalesce(last_name, 'nan') AS name
          FROM p WHERE coalesce(first_name, 'nan') <> '' AND coalesce(last_name, 'nan') <> ''),
people AS (SELECT DISTINCT names.player_id, name, b.birthDate, c.nationality FROM names
           LEFT JOIN (SELECT DISTINCT player_id, date_of_birth AS birthDate FROM p WHERE date_of_birth IS NOT NULL) b
             USING (player_id)
           LEFT JOIN (SELECT DISTINCT player_id, nationality FROM p WHERE nationality IS NOT NULL) c USING (player_id))
SELECT CAST(player_id AS VARCHAR) AS pid, name, birthDate, nationality, numSeasons, CAST(maxPPG AS DOUBLE) AS maxPPG,
       CAST(totalGP AS BIGINT) AS totalGP, CAST(maxGoals AS BIGINT) AS maxGoals, CAST(maxPoints AS BIGINT) AS maxPoints,
       firstSeason, lastSeason
FROM people JOIN per_player USING (player_id)
"""


CAREER_AGGREGATES_SQL = _career_aggregates_sql()


def _career_feature_table_sql(cutoff: int = DEFAULT_CUTOFF) -> str:
    """Reference SQL (DuckDB, over the raw tables as views) of ``career_feature_table``."""
    league, year = sqltext.present("LEAGUE"), sqltext.present("LEAGUE_YEAR")
    lk, yk = sqltext.slug("league"), sqltext.slug("league_year")
    year_int = "TRY_CAST(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN {t} END AS BIGINT)"

    def leading(c: str) -> str:
        t = sqltext.strip(f"substr({c}, 1, 4)")
        return year_int.format(t=t)

    return f"""
WITH agg AS ({_career_aggregates_sql(cutoff)}),
years AS (SELECT DISTINCT {sqltext.slug('L')} AS lk, {sqltext.slug('Y')} AS yk, Y AS y
          FROM (SELECT {league} AS L, {year} AS Y FROM player_stats) WHERE L IS NOT NULL AND Y IS NOT NULL),
nodes AS (SELECT DISTINCT player_id, {lk} AS lk, {yk} AS yk FROM {sqltext.season_rows()}),
flags AS (SELECT CAST(player_id AS VARCHAR) AS pid,
                 max(CASE WHEN substr(y, 1, 4) < '{cutoff}' AND lk = 'NHL' THEN 1 ELSE 0 END) AS nhl,
                 max(CASE WHEN substr(y, 1, 4) >= '{cutoff}' THEN 1 ELSE 0 END) AS cont
          FROM nodes JOIN years USING (lk, yk) GROUP BY player_id),
rows AS (
  SELECT pid, name, birthDate, coalesce(nationality, 'Unknown') AS nationality, numSeasons, maxPPG,
         maxPPG / numSeasons AS avgPPG, totalGP, maxGoals, maxPoints,
         {cutoff} - {leading('birthDate')} AS ageAtCutoff,
         coalesce({leading('lastSeason')} - {leading('firstSeason')}, 0) AS careerLength,
         CAST(coalesce(nhl, 0) AS INTEGER) AS playedNHL, CAST(coalesce(cont, 0) AS INTEGER) AS label
  FROM agg LEFT JOIN flags USING (pid) WHERE numSeasons >= 2),
codes AS (SELECT nationality, CAST(row_number() OVER (ORDER BY nationality) - 1 AS INTEGER) AS nationalityEnc
          FROM (SELECT DISTINCT nationality FROM rows))
SELECT pid, name, birthDate, nationality, numSeasons, maxPPG, avgPPG, totalGP, maxGoals, maxPoints,
       CAST(ageAtCutoff AS BIGINT) AS ageAtCutoff, CAST(careerLength AS BIGINT) AS careerLength, playedNHL,
       nationalityEnc, label
FROM rows JOIN codes USING (nationality) WHERE ageAtCutoff BETWEEN 25 AND 35
"""


CAREER_FEATURE_TABLE_SQL = _career_feature_table_sql()
