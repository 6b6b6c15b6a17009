"""Personal data by pattern, then by context learned from what the patterns found.

Strict patterns give seed entities.  The words before the seeds and the shapes
the seeds have become lexical patterns.  Patterns and the identifiers that they
meet form a graph, in which a pattern is as reliable as its identifiers are
certain and an identifier as certain as its best pattern is reliable.  After a
few rounds the reliable patterns name identifiers that no strict pattern allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkgraph.llm.common import read, stage, text_or_empty

KINDS = ["email", "ip", "card", "phone"]
#: The patterns never step back over what they have read, so they take linear time on any text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything that may be an identifier: a word with a digit or @ in it, or a whole run of digits with
#: spaces, dots, hyphens and brackets between them.  A dot before a space ends the run, as it ends a sentence.
MENTIONS = {
    "word": r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+",
    "run": (r"(?<![\p{L}0-9+])(?:\(\+?[0-9]++\)|\+?[0-9]++(?![\p{L}@]))"
            r"(?:(?:[\x20()-]|\.(?!\x20))*+[0-9]++(?![\p{L}@]))*+"),
}
ROUNDS = 3
#: A pattern counts if it met this many different identifiers, and names new ones from this reliability on.
SUPPORT, RELIABLE = 5, 0.9


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def valid(kind: Column, match: Column) -> Column:
    """Whether what a kind's pattern matched is one: parts of at most 255, numbers of digits, the check digit."""
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    size = F.length(digits(match))
    return (F.when(kind == "email", True)
            .when(kind == "ip", F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))
            .when(kind == "card", size.between(13, 19) & luhn(digits(match)))
            .otherwise(size.between(9, 15)))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches with the length of the text since the last one, and the last word before each."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(found.alias("match"), F.split(text, pattern, -1).alias("gap"), F.concat(F.array(F.lit("")), found).alias("last"))

    def one(part: Column, nth: Column) -> Column:
        earlier = F.rtrim(F.concat(F.right(part["last"], F.lit(40)), F.right(part["gap"], F.lit(40))), F.lit(" (<[\"'"))
        return F.struct(F.lit(kind).alias("kind"), nth.alias("nth"), F.length(part["gap"]).alias("gap"),
                        F.lower(F.substring_index(earlier, " ", -1)).alias("before"), part["match"].alias("match"))

    return F.filter(F.transform(parts, one), lambda m: m["match"].isNotNull())


def _shape(match: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(match, "[0-9]", "9"), r"\p{L}+", "a"), "(?:9?a9?){3,}", "x")


def locate(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (row, doc_id), and what the patterns match in them: row, kind, start, end, before, match."""
    text = F.col("text")
    found = F.flatten(F.array(*(_matches(text, k, p) for k, p in (PATTERNS | MENTIONS).items())))
    rows = stage(docs.select("doc_id", F.when(text.rlike("[0-9@]"), found).alias("found"),
                             F.monotonically_increasing_id().alias("row")), "text-matches")
    each = rows.select("row", F.inline("found"))
    order = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("match")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("row", "doc_id"), each.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))


def _clear_of(spans: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows of ``spans`` that share no character with a row of ``taken``; both have row, start and end."""
    both = spans.withColumn("at", F.col("end") - 1).withColumn("until", F.lit(None).cast("long")).unionByName(
        taken.select("row", F.col("start").alias("at"), F.col("end").cast("long").alias("until")), allowMissingColumns=True)
    reached = F.max("until").over(Window.partitionBy("row").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("reached", F.coalesce(reached, F.lit(0))).where(
        F.col("until").isNull() & (F.col("reached") <= F.col("start"))).select(*spans.columns)


def learn_contexts(mentions: DataFrame) -> DataFrame:
    """Identifiers that reliable patterns name: (match, kind, certainty).

    ``mentions`` has match, kind (null if no strict pattern knows it), and
    patterns (an array of text).
    """
    edges = stage(mentions.select("match", "kind", F.explode("patterns").alias("pattern")).distinct(), "pattern-graph")
    kinds = F.explode(F.array(*map(F.lit, KINDS)))
    # An identifier's certainty for each kind: 1 or 0 for seeds, 0 at first for the others.
    certain = stage(edges.select("match", "kind").distinct().select(
        "match", (F.col("kind").isNotNull()).alias("seed"), F.col("kind").alias("own"), kinds.alias("kind")).select(
        "match", "seed", "kind", F.when(F.col("own") == F.col("kind"), 1.0).otherwise(0.0).alias("certainty")), "certainty")
    graph = stage(edges.select("match", "pattern"), "graph-edges")
    for _ in range(ROUNDS):
        reliable = stage(graph.join(certain, "match").groupBy("pattern", "kind").agg(
            (F.sum("certainty") / F.count(F.lit(1))).alias("reliability"), F.count(F.lit(1)).alias("support"))
            .where((F.col("support") >= SUPPORT) & (F.col("reliability") > 0)), "pattern-reliability")
        best = stage(graph.join(reliable, "pattern").groupBy("match", "kind").agg(F.max("reliability").alias("best")), "identifier-certainty")
        certain = stage(certain.join(best, ["match", "kind"], "left").select(
            "match", "seed", "kind", F.when(F.col("seed"), F.col("certainty")).otherwise(F.coalesce("best", F.lit(0.0))).alias("certainty")), "certainty")
    choice = F.max(F.struct("certainty", "kind"))
    return certain.where((~F.col("seed")) & (F.col("certainty") >= RELIABLE)).groupBy("match").agg(choice.alias("c")).select(
        "match", F.col("c.kind").alias("kind"), F.col("c.certainty").alias("certainty"))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_learned.

    The counts and base_sha256 cover what the strict patterns found; spans adds
    the n_learned spans found by context.  A span is kind:start:end in code
    points, end exclusive, sorted by kind as in KINDS, then start.  A null text
    counts as empty and has no spans.  Repeated rows stay and extra columns are
    ignored.
    """
    rows, found = locate(docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text")))
    found = stage(found, "located-matches")
    base = found.where(F.col("kind").isin(KINDS)).where(valid(F.col("kind"), F.col("match")))
    # A number inside a longer span, such as a phone number's digits that pass as a card, is no evidence of its own.
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    seeds = base.withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0))).where("reached < end")
    trimmed = F.regexp_replace("match", r"^[^\p{L}0-9+(]+|[^\p{L}0-9)]+$", "")
    mentions = found.where((F.col("kind") == "word") | ((F.col("kind") == "run") & F.col("match").contains(" "))).select(
        "row", (F.col("start") + F.length(F.regexp_extract("match", r"^[^\p{L}0-9+(]*", 0))).alias("start"),
        trimmed.alias("match"), "before", (F.col("kind") == "run").alias("run")).where(F.length("match") > 5).withColumn(
        "end", F.col("start") + F.length("match"))
    candidates = stage(_clear_of(mentions, base), "candidates")
    patterns = F.array(F.concat(F.lit("word "), F.regexp_replace("before", "[0-9]", "9")),
                       F.concat(F.lit("before "), _shape(F.col("before"))), F.concat(F.lit("shape "), _shape(F.col("match"))))
    known = seeds.select("match", "kind").distinct()
    evidence = seeds.select("match", "before", "kind").union(
        candidates.select("match", "before").join(known, "match", "left").select("match", "before", "kind"))
    learned = learn_contexts(evidence.select("match", "kind", patterns.alias("patterns"))).select("match", F.col("kind").alias("as"))
    named = stage(candidates.join(learned, "match").select("row", F.col("as").alias("kind"), "start", "end", "run"), "named-candidates")
    # A word inside a run that is named itself adds nothing.
    runs = named.where("run")
    added = runs.union(_clear_of(named.where("not run"), runs)).select("row", "kind", "start", "end", F.lit(False).alias("base"))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = base.select("row", "kind", "start", "end", F.lit(True).alias("base")).union(added).select(
        "row", F.struct(place.alias("place"), "start", "end", "kind", "base").alias("span"))
    each = spans.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("all"))

    def joined(list_: Column) -> Column:
        return F.array_join(F.transform(list_, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = F.coalesce("all", F.array().cast(each.schema["all"].dataType))
    strict = F.filter("every", lambda s: s["base"])
    return rows.join(each, "row", "left").withColumn("every", every).withColumn("strict", strict).select(
        "doc_id", *map(of_kind, KINDS),
        F.sha2(joined(F.col("strict")), 256).alias("base_sha256"), joined(F.col("every")).alias("spans"),
        (F.size("every") - F.size("strict")).cast("long").alias("n_learned"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents, by pattern and by learned context."""
    return find_personal_data(read(spark, tables_dir, "documents"))
