"""Mixing sources to target weights: a temperature on token shares, then blocks that each hold the mixture."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkgraph.llm.common import read, running_totals, stage, text_or_empty

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_weights(tokens: DataFrame, target_entropy: float | None = None,
                   max_repeats: float | None = None) -> DataFrame:
    """Target weight and number of passes of every source.

    ``tokens`` has one row per source: source, tokens (positive).  Weights are
    the token shares raised to an exponent between 0 (all sources equal) and 1
    (as they are), then normalised.  Bisection finds the largest exponent whose
    mixture has at least ``target_entropy`` (in nats), or the smallest one that
    passes over no source more than ``max_repeats`` times while the least
    repeated source is passed once.  With both, the repetition limit wins.  An
    entropy beyond that of equal weights gives equal weights.
    """
    if target_entropy is None and max_repeats is None:
        raise ValueError("give target_entropy, max_repeats or both")
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0)))  # one row per source
    shares = stage(tokens.withColumn("share", F.col("tokens") / total), "source-shares")

    def measure(exponent: float) -> tuple[float, float]:
        """Entropy of the mixture, and the passes over the most repeated source."""
        power = F.pow("share", F.lit(exponent))
        got = shares.agg(F.sum(power).alias("z"), F.sum(power * F.log(power)).alias("s"),
                         F.max(power / F.col("share")).alias("most"), F.min(power / F.col("share")).alias("least")).first()
        if got.z is None:
            return 0.0, 1.0
        return math.log(got.z) - got.s / got.z, got.most / got.least

    def bisect(holds_low: bool, test) -> float:
        """The exponent where ``test`` changes; ``holds_low`` tells on which side it holds."""
        low, high = 0.0, 1.0
        if test(high if holds_low else low):
            return high if holds_low else low
        while high - low > 1e-5:
            middle = (low + high) / 2
            if test(middle) == holds_low:
                low = middle
            else:
                high = middle
        return low if holds_low else high

    exponent = 0.0
    if target_entropy is not None:
        exponent = bisect(True, lambda a: measure(a)[0] >= target_entropy)
    if max_repeats is not None:
        exponent = max(exponent, bisect(False, lambda a: measure(a)[1] <= max_repeats * (1 + 1e-12)))
    power = F.pow("share", F.lit(exponent))
    whole = Window.partitionBy(F.lit(0))
    return shares.select(
        "source", "tokens", "share", (power / F.sum(power).over(whole)).alias("weight"),
        (power / F.col("share") / F.min(power / F.col("share")).over(whole)).alias("passes"))


def mixture(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = MAX_REPEATS,
            block_tokens: int = BLOCK_TOKENS, seed: int = 0, doc_id: str = "doc_id", text: str = "text",
            source: str = "source") -> DataFrame:
    """The training order: one row per draw of a document.

    Columns: doc_id, text_hash (xxhash64 of the text), source, tokens (words
    plus one end), weight (the source's target), pass (from 0), block and slot
    (both from 0).  Each source is passed over in permutations of its own.  A
    last, partial pass ends when its token budget is used up.  The draws are
    cut into blocks of about ``block_tokens``, each with every source at its
    weight, and shuffled inside the block.  Every document is drawn at least
    once.  Rows without a source form a source of their own, null texts count
    as empty, repeated rows are drawn as separate documents, and an empty table
    gives an empty plan.
    """
    sized = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"), F.col(source).cast("string").alias("source"))
    rows = stage(sized.select("doc_id", F.xxhash64("text").alias("text_hash"), "source",
                              (F.regexp_count("text", F.lit(WORD)) + 1).cast("long").alias("tokens"),
                              F.monotonically_increasing_id().alias("row")), "document-sizes")
    weights = stage(source_weights(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")),
                                   target_entropy, max_repeats), "source-weights")
    named = weights.select(F.col("source").alias("of"), F.col("tokens").alias("source_tokens"), "weight", "passes")
    # The last pass is partial; 1e-9 keeps rounding from opening another one.
    draws = rows.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "text_hash", "source", "tokens", "row", "source_tokens", "weight", "passes",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-9).cast("int") - 1)).alias("pass"),
    ).withColumn("order", F.xxhash64("row", "pass", F.lit(seed))).withColumn("part", F.pmod("order", F.lit(PARTS)))
    starts = running_totals(draws, ["source", "pass"], "part", F.col("tokens"), "start")
    starts = starts.select(F.col("source").alias("of"), F.col("pass").alias("of_pass"), F.col("part").alias("of_part"), "start")
    inside = Window.partitionBy("source", "pass", "part").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = draws.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("pass") == F.col("of_pass")) & (F.col("part") == F.col("of_part")))
    reached = F.col("pass") * F.col("source_tokens") + F.col("start") + F.col("inside")
    budget = F.col("passes") * F.col("source_tokens")
    planned = placed.withColumn("reached", reached).where((F.col("pass") == 0) | (F.col("reached") < budget * (1 - 1e-12))).withColumn(
        "block", F.floor(F.col("reached") / (F.col("weight") * block_tokens)).cast("long"))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("order", F.lit(seed + 1)), "row", "pass")
    return planned.select("doc_id", "text_hash", "source", "tokens", "weight", "pass", "block",
                          (F.row_number().over(shuffled) - 1).alias("slot"))


def mix_documents(docs: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed documents with all their columns; repeated draws are repeated rows.

    Written to files, each file holds a stretch of the training order.  Only the
    order inside a file holds then, since Spark reads files by size and not by
    name.  For the full order use ``mixture``, which returns block and slot.
    """
    # Plain columns that are never null, so that dropping repeats and joining need the texts shuffled only once.
    key = [F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("doc_id").isNull().alias("_no_id")]
    draws = mixture(docs, max_repeats=max_repeats).select(
        *key, F.col("text_hash").alias("_hash"), F.col("block").alias("_block"), F.col("slot").alias("_slot"))
    # Repeated rows with one id and text are as many draws already; each joins one copy.
    same = ["_id", "_no_id", "_hash"]
    mixed = docs.select("*", *key, F.xxhash64(text_or_empty("text")).alias("_hash")).dropDuplicates(same).join(draws, same)
    return mixed.repartitionByRange("_block", "_slot").sortWithinPartitions("_block", "_slot").select(*docs.columns)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' sources flattened until the rarest is repeated twice, as blocks of a million tokens."""
    return mixture(read(spark, tables_dir, "documents"))
