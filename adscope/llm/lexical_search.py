"""Ranked lexical search for many queries at once, sharing what they have in common.

A document's score for a query is the sum over the query's terms, so sets of
terms that several queries share need to be summed only once per document.
The queries are first rewritten: wherever two sums stand side by side in
several queries, they become one new sum, again and again.  The result is a
graph in which each sum has two parts and may serve many others.  Documents are
then scored in batches, every sum of the graph being worked out once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table, stored

TOP = 10
# Queries that are answered together; their terms are held by the driver and by each task.
BLOCK_ITEMS = 500
# Sums held at a time, over all documents of a batch.
_BATCH_SUMS = 1 << 22

# A-Z in lower case; every other ASCII character that is no letter or digit ends a term.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or "").encode("utf-8").translate(_TERM_BYTES).split()


def shared_sums(queries: Sequence[set[int]], size: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Rewrite queries of terms 0 to ``size`` - 1 so that they share sums.

    Returns the pairs that make up sum ``size``, ``size`` + 1, and so on, each
    pair naming terms or earlier sums, and every query as a list of both.
    Terms stand in the order of how many queries have them, so that common
    ones meet; the work grows with the number of terms and not of their pairs.
    """
    common = Counter(t for q in queries for t in q)
    rows = [sorted(q, key=lambda t: (-common[t], t)) for q in queries]
    sums: dict[tuple[int, int], int] = {}
    while True:
        uses = Counter(pair for row in rows for pair in pairwise(row))
        if max(uses.values(), default=0) < 2:
            return list(sums), rows
        for k, row in enumerate(rows):
            out, i = [], 0
            while i < len(row):
                here = uses[tuple(row[i : i + 2])]
                if here > 1 and here >= uses[tuple(row[i + 1 : i + 3])]:
                    out.append(sums.setdefault((row[i], row[i + 1]), size + len(sums)))
                    i += 2
                else:
                    out.append(row[i])
                    i += 1
            rows[k] = out


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and its terms from ``vocabulary`` with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, found, counts = [], [], []
            for text in b.column(1):
                own = terms(text.as_py())
                uses = Counter(own)
                known = [t for t in uses if t in vocabulary]
                words.append(len(own))
                found.append(np.array([vocabulary[t] for t in known], np.int32))
                counts.append(np.array([uses[t] for t in known], np.int64))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(words, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "words", "terms", "counts"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, words long, terms array<int>, counts array<long>"
    ).filter("words > 0")


def _best(scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The best ``top`` columns of each row; equal scores by smaller id, null ids last."""
    order = np.lexsort((ids, unnamed, -scores), axis=1)[:, :top]
    return tuple(np.take_along_axis(x, order, axis=1) for x in (scores, ids, unnamed))


def _search_block(docs: DataFrame, items: dict, top: int) -> DataFrame:
    """The best documents of each item; ``items`` has a set of terms for every id."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    postings = stored(_postings(docs, vocabulary), "postings")
    total = postings.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    sums, rows = shared_sums([{vocabulary[t] for t in own} for own in items.values()], len(vocabulary))
    item_ids = np.array([-1 if i is None else i for i in items], np.int64)
    no_item = np.array([i is None for i in items])
    step = max(1, _BATCH_SUMS // (len(vocabulary) + len(sums) + len(rows)))

    def scored(b: pa.RecordBatch) -> np.ndarray:
        """Scores of all items (rows) for the documents of a batch (columns)."""
        found, counts = b.column(2), b.column(3).flatten().to_numpy()
        doc = np.repeat(np.arange(len(b)), np.diff(found.offsets.to_numpy()))
        lengths = np.array([10 + 90 * n * total.docs // total.words for n in b.column(1).to_pylist()], np.int64)
        term = found.flatten().to_numpy()
        parts = np.zeros((len(vocabulary) + len(sums), len(b)), np.int64)
        parts[term, doc] = weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * lengths[doc]))
        for k, (left, right) in enumerate(sums, len(vocabulary)):
            np.add(parts[left], parts[right], out=parts[k])
        return np.stack([parts[row].sum(axis=0) for row in rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros((len(rows), 0), kind) for kind in (np.int64, np.int64, bool))
        for whole in batches:
            for at in range(0, len(whole), step):
                b = whole.slice(at, step)
                ids = b.column(0)
                named = (ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False))
                new = (scored(b), *(np.broadcast_to(x, (len(rows), len(b))) for x in named))
                best = _best(*(np.concatenate(pair, axis=1) for pair in zip(best, new)), top)
        scores, ids, unnamed = best
        item, place = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item_ids[item], mask=no_item[item]), pa.array(ids[item, place], mask=unnamed[item, place]),
             pa.array(scores[item, place])], ["item_id", "doc_id", "score"],
        )

    found = postings.filter(F.size("terms") > 0).withColumn("doc_id", F.col("doc_id").cast("long"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.mapInArrow(run, "item_id long, doc_id long, score long").withColumn(
        "rank", F.row_number().over(order)
    ).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``top`` documents for each item's text, with BM25 scores in whole numbers.

    ``items(item_id, text)`` are the queries, answered in blocks of about
    ``block_items``; ``docs(doc_id, text)`` are all searched for every item.
    Ids are whole numbers.  Returns ``(item_id, rank, doc_id, score)``; items
    without a term, or whose terms no document holds, have no rows.

    Null and empty texts have no terms.  Rows of items with one id, null
    included, are one item with the terms of all.  Repeated documents rank side
    by side; among equal scores the smaller id is first and a null one last.
    An empty table on either side gives an empty result.  Other columns are
    ignored.
    """
    blocks = max(1, math.ceil(items.count() / block_items))
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        own: dict = {}
        chosen = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        for r in chosen.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
            own.setdefault(r.item_id, set()).update(terms(r.text))
        own = {i: found for i, found in own.items() if found}
        if own:
            result = result.unionByName(_search_block(docs, own, top))
    return result


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


# The same result in DuckDB's SQL.
_TERMS_SQL = rf"""
SELECT {{id}}, unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
  '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM {{table}}
"""
DOCUMENTS_FOR_ITEMS_SQL = f"""
WITH words AS ({_TERMS_SQL.format(id='doc_id', table='documents')}),
asked AS (SELECT DISTINCT * FROM ({_TERMS_SQL.format(id='item_id', table='benchmark')})),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
total AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS words FROM lengths),
uses AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM uses, total GROUP BY term
),
parts AS (
  SELECT doc_id, term, w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words))) AS part
  FROM uses JOIN weights USING (term) JOIN lengths USING (doc_id), total
),
scores AS (SELECT item_id, doc_id, CAST(sum(part) AS BIGINT) AS score FROM asked JOIN parts USING (term) GROUP BY ALL)
SELECT * FROM (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
         doc_id, score FROM scores WHERE score > 0
) WHERE rank <= 10
"""
