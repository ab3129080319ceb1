"""Removing runs of lines that repeat earlier text anywhere in the corpus."""

from __future__ import annotations

from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table, stored

MIN_WORDS = 50


def _sequences(docs: DataFrame) -> DataFrame:
    """Each distinct document's lines as ids, without blank lines.

    ``doc`` orders documents by id, those without one last, then by text.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda s: F.trim(s)), lambda s: s != "")
    return (
        docs.select(_document_key(), F.transform(lines, lambda s: F.xxhash64(s)).alias("names"))
        .filter(F.size("names") > 0)
    )


def _document_key() -> F.Column:
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version")
    ).alias("doc")


def _repeats_by_size(docs: DataFrame) -> list[DataFrame]:
    """Runs of 1, 2, 4, ... lines that occur more than once: ``(doc, place, name)``.

    This is prefix doubling over sequences of line ids.  A run of 2k lines is
    named by the names of its two halves, so a document's names follow from
    those of the round before without a shuffle.  Only documents that still
    have a run that occurs elsewhere go into the next round, and the rounds end
    when none is left.
    """
    active = stored(_sequences(docs).distinct(), "line-ids")
    found, size = [], 1
    while True:
        windows = active.select("doc", F.posexplode("names").alias("place", "name"))
        # Written first, so that the join can split the rows of a frequent name.
        frequent = stored(
            windows.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("name"), "line-intervals"
        )
        hits = stored(windows.join(frequent, "name").select("doc", "place", "name"), "line-repeats")
        if found and hits.isEmpty():
            return found
        found.append(hits)
        halves = F.transform(
            F.sequence(F.lit(0), F.size("names") - size - 1),
            lambda i: F.xxhash64(F.col("names")[i], F.col("names")[i + size]),
        )
        active = stored(
            active.filter(F.size("names") > size)
            .join(hits.select("doc").distinct(), "doc", "left_semi")
            .select("doc", halves.alias("names")),
            "line-ids",
        )
        size *= 2


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Where runs of lines repeat earlier text: ``(doc, place, lines)``.

    ``lines`` is the longest prefix that a suffix shares with any earlier one,
    in document order.  It is put together from runs of falling powers of two.
    Suffixes with a common prefix form a group.  Those that also share the next
    run go on as a group of their own; the first of them stays behind as well,
    to stand for them all where less is shared.  So each suffix comes after
    another one in a single group only, and the table does not grow with the
    square of a group.
    """
    levels = _repeats_by_size(docs)
    start = F.struct("doc", "place")
    state = levels[0].select(
        "doc", "place", F.lit(0).cast("long").alias("group"), F.lit(0).alias("lines"), F.lit(False).alias("repeats")
    )
    for level in reversed(range(len(levels))):
        following = levels[level].select(F.col("doc").alias("in"), F.col("place").alias("at"), "name")
        here = (F.col("doc") == F.col("in")) & (F.col("place") + F.col("lines") == F.col("at"))
        named = stored(state.join(following, here, "left").drop("in", "at"), "line-groups")
        # Written first, so that the join can split the rows of a frequent name.
        shared = stored(
            named.filter("name is not null").groupBy("group", "name")
            .agg(F.count(F.lit(1)).alias("n"), F.min(start).alias("first")).filter("n > 1").drop("n"),
            "line-groups-shared",
        )
        stays = F.struct("group", "lines", "repeats")
        goes = F.struct(
            F.xxhash64("group", "name").alias("group"), (F.col("lines") + (1 << level)).alias("lines"),
            (start != F.col("first")).alias("repeats"),
        )
        steps = (
            F.when(F.col("first").isNull(), F.array(stays))
            .when(start == F.col("first"), F.array(stays, goes)).otherwise(F.array(goes))
        )
        state = (
            named.join(shared, ["group", "name"], "left")
            .select("doc", "place", F.explode(steps).alias("s")).select("doc", "place", "s.*")
        )
    return state.filter("repeats").select("doc", "place", "lines")


def without_runs(text: str, runs: list, min_words: int) -> str:
    """``text`` without repeated runs of at least ``min_words`` words.

    ``runs`` are ``(place, lines)`` among the lines that are not blank.  Each
    must have the words by itself, whatever it overlaps.
    """
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line.strip(" ")]
    words = [0, *accumulate(len(lines[i].split()) for i in filled)]
    gone, done = set(), 0
    for place, length in sorted(runs):
        end = place + length
        if words[end] - words[place] >= min_words:
            gone.update(filled[max(place, done) : end])
            done = max(done, end)
    return "\n".join(line for i, line in enumerate(lines) if i not in gone)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete runs of lines that repeat earlier text, keeping the first copy.

    A run counts from one line up and is deleted when it has at least
    ``min_words`` words, whatever the number of its copies.  Documents come in
    the order of doc_id, those without one last.  Lines are compared without
    leading and trailing blanks; blank lines are skipped over and stay.

    All rows and columns of ``docs`` are kept; only ``text`` changes, to an
    empty string if nothing is left.  Null and empty texts stay as they are.
    Rows that repeat both id and text are one document and change alike.
    """
    runs = repeated_runs(docs).groupBy("doc").agg(F.collect_list(F.struct("place", "lines")).alias("runs"))

    @F.pandas_udf("string")
    def clean(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([
            t if t is None or r is None else without_runs(t, [(x["place"], x["lines"]) for x in r], min_words)
            for t, r in zip(texts, runs)
        ], dtype=object)

    kept = docs.select(F.struct("*").alias("row"), "text", _document_key())
    joined = kept.join(runs.withColumnRenamed("doc", "of"), F.col("doc").eqNullSafe(F.col("of")), "left")
    return joined.select(F.col("row").withField("text", clean("text", "runs")).alias("row")).select("row.*")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text after repeated runs are deleted, and what went."""
    docs = corpus_table(spark, base_dir, "documents")
    return drop_repeated_lines(docs.withColumn("before", F.length("text"))).select(
        "doc_id", "text", (F.col("before") - F.length("text")).alias("removed_chars")
    )
