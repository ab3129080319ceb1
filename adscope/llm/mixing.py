"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table, stored

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000


def least_exponent(holds: Callable[[float], bool]) -> float:
    """Smallest exponent in [0, 1] for which ``holds``, found by bisection.

    ``holds`` is false below some exponent and true above; one is returned
    when it never holds.
    """
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(30):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def mixing_exponent(shares: DataFrame, max_repeats: float, target_entropy: float | None = None) -> float:
    """Exponent that turns source shares into weights.

    ``shares(tokens)`` has one row for each source.  Zero gives all sources
    equal weight, one keeps their shares.  The result is the flattest mix in
    which, with the largest source read once, no source is read more than
    ``max_repeats`` times, and whose entropy in nats is at most
    ``target_entropy`` if that is given.
    """
    shares = shares.filter("tokens > 0")
    most, least = shares.agg(F.max("tokens"), F.min("tokens")).first()
    if most is None or most == least:
        return 1.0
    exponent = least_exponent(lambda a: (1 - a) * math.log(most / least) <= math.log(max_repeats))
    if target_entropy is not None:

        def low_enough(a: float) -> bool:
            part = F.pow(F.col("tokens") / most, F.lit(a))
            total, weighted = shares.agg(F.sum(part), F.sum(part * F.log(part))).first()
            return math.log(total) - weighted / total <= target_entropy

        exponent = max(exponent, least_exponent(low_enough))
    return exponent


def mix_sources(
    docs: DataFrame,
    max_repeats: float = MAX_REPEATS,
    target_entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Repeat the documents of small sources until the mix has its weights.

    Weights are the sources' token shares raised to an exponent (see
    ``mixing_exponent``) and normalised.  The largest source is read once, so
    no document is dropped; the others are read as often as their weight asks.
    Each reading deals a source's documents in blocks of about
    ``block_tokens`` words and orders the blocks anew; the last, partial
    reading ends with the block and document that reach the source's budget.

    Adds ``reading`` (0 for the first) and ``mix_position`` (0 to 1); in the
    order of mix_position, all sources advance at their weights.  Columns of
    these names are replaced, all others are kept.  A null source is a source
    of its own.  Null and empty texts have no words and are read as often as
    the whole readings of their source.  Repeated rows count as often as they
    occur.
    """
    words = F.when(F.trim("text") == "", 0).otherwise(F.size(F.split(F.trim("text"), r"\s+")))
    kept = [c for c in docs.columns if c not in ("reading", "mix_position")]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        F.struct("source").alias("origin"),
        F.coalesce(words, F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    )
    shares = stored(rows.groupBy("origin").agg(F.sum("tokens").alias("tokens")), "source-shares")
    most = shares.agg(F.max("tokens")).first()[0] or 0
    exponent = mixing_exponent(shares, max_repeats, target_entropy)
    readings = F.when(
        F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(float(max(most, 1))), F.lit(exponent - 1))
    ).otherwise(1.0)
    plan = shares.select(
        "origin",
        F.round(readings, 9).alias("readings"),
        F.ceil(F.col("tokens") / block_tokens).alias("blocks"),
        F.col("tokens").alias("source_tokens"),
    )
    dealt = rows.join(plan, "origin")
    dealt = dealt.withColumn("block", F.pmod("key", F.greatest("blocks", F.lit(1))))

    # Each reading lays all blocks end to end in an order of its own.
    whole = F.floor("readings")
    order = Window.partitionBy("origin", "reading").orderBy(F.xxhash64(F.lit(seed), "reading", "block"), "block")
    blocks = (
        dealt.groupBy("origin", "block", "readings").agg(F.sum("tokens").alias("size"))
        .withColumn("reading", F.explode(F.sequence(F.lit(0), whole.cast("int"))))
        .select("origin", "block", "reading", (F.sum("size").over(order) - F.col("size")).alias("before"))
    )
    inside = Window.partitionBy("origin", "block").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("upto", F.sum("tokens").over(inside)).join(blocks, ["origin", "block"]).withColumn(
        "place", F.coalesce(F.try_divide(F.col("before") + F.col("upto"), F.col("source_tokens")), F.lit(0.0))
    )
    # The last reading is a partial one, up to the source's budget.
    read = (F.col("reading") < whole) | ((F.col("tokens") > 0) & (F.col("place") <= F.col("readings") - whole))
    return placed.filter(read).select(
        "row.*", "reading",
        F.least((F.col("reading") + F.col("place")) / F.col("readings"), F.lit(1.0)).alias("mix_position"),
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as often as the mix reads them, with their place in it."""
    mixed = mix_sources(corpus_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "source", "reading", "mix_position")
