"""Exact duplicates by polynomial fingerprints that are put together from chunks.

A text's bytes are the coefficients of a polynomial, and its fingerprint is the
polynomial's value at a fixed point, modulo a prime.  The value of a chunk,
shifted by the number of bytes after it, is that chunk's share of the whole.  So
the chunks of a long text can be worked on anywhere, and their shares add up.
Texts with equal fingerprints are then compared chunk by chunk: no result rests
on a fingerprint alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table, stored

CHUNK_BYTES = 1 << 16
# Two primes below 2**31, so that products fit in 64 bits, and a point for each.
MODULI = ((2_147_483_647, 911_382_323), (2_147_483_629, 972_663_749))
# Copies of one text that are compared with it in one task.
COMPARED_ROWS = 1_000


def powers(modulus: int, point: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``point``, the highest first."""
    out = np.ones(1, np.int64)
    while len(out) < count:
        out = np.concatenate([out, out * pow(point, len(out), modulus) % modulus])
    return out[:count][::-1]


def _keyed(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, text)``: a hash of the text tells rows with one id apart."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))


def _chunk(text: str, place: Column, size: int) -> Column:
    """Chunk number ``place``, from 0, of a text's bytes."""
    return F.substring(F.col(text).cast("binary"), place * size + 1, F.lit(size))


def _last_place(size: int) -> Column:
    """Number of a text's last chunk by its ``length``; an empty text has one chunk."""
    return F.greatest(F.lit(0), F.ceil(F.col("length") / size).cast("int") - 1)


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])


def fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, moduli: Sequence[tuple[int, int]] = MODULI
) -> DataFrame:
    """``(doc_id, version, copies, length, fingerprint)`` of each different row.

    A-Z count as lower case.  First chunks are worked on where their documents
    lie; the further chunks of long texts are dealt out over the cluster.
    """
    rows = _keyed(docs).withColumn("length", F.octet_length("text").cast("long"))
    further = rows.filter(F.col("length") > chunk_bytes).select(
        "*", F.explode(F.sequence(F.lit(1), _last_place(chunk_bytes))).alias("place")
    )
    columns = ["doc_id", "version", "length", "place"]
    chunks = rows.withColumn("place", F.lit(0)).select(*columns, _chunk("text", F.lit(0), chunk_bytes).alias("chunk"))
    chunks = chunks.unionByName(
        further.select(*columns, _chunk("text", F.col("place"), chunk_bytes).alias("chunk")).repartition("version", "place")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [powers(*m, chunk_bytes) for m in moduli]
        for batch in batches:
            shares = np.zeros((2, len(batch)), np.int64)
            for i, (length, place, piece) in enumerate(zip(*batch.columns[2:])):
                length, place = length.as_py(), place.as_py()
                data = np.frombuffer(piece.as_py().lower(), np.uint8).astype(np.int64)
                after = length - place * chunk_bytes - len(data)
                for k, ((modulus, point), table) in enumerate(zip(moduli, tables)):
                    value = int(data @ table[chunk_bytes - len(data) :]) % modulus
                    shares[k, i] = value * pow(point, after, modulus) % modulus
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *map(pa.array, shares)], [*columns, "a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    shares = chunks.mapInArrow(run, f"doc_id {kind}, version long, length long, place int, a long, b long")
    # Repeated rows add the same shares again, once for each copy.
    added = shares.groupBy("doc_id", "version", "length").agg(
        F.count_if(F.col("place") == 0).alias("copies"), F.sum("a").alias("a"), F.sum("b").alias("b")
    )
    a, b = (F.expr(f"{c} div copies") % modulus for c, (modulus, _) in zip("ab", moduli))
    return added.select("doc_id", "version", "copies", "length", (F.shiftleft(a, 31) + b).alias("fingerprint"))


def _unequal(docs: DataFrame, linked: DataFrame, chunk_bytes: int) -> DataFrame:
    """``(doc_id, version)`` of rows whose text differs from that of their leader.

    Each leader's chunks are copied once per thousand of its followers, and
    each copy meets its share of them, so a large group is spread over tasks.
    """
    shares = F.ceil(F.col("rows") / COMPARED_ROWS).cast("int")
    rows = _keyed(docs)
    members = linked.filter("rows > 1").select("doc_id", "version", "length", "fingerprint", "leads", shares.alias("shares"))
    texts = stored(
        rows.join(members, _same_row(rows, members)).select(
            members["*"], F.translate("text", ascii_uppercase, ascii_lowercase).alias("text")
        ), "possible-copies",
    )
    place = F.explode(F.sequence(F.lit(0), _last_place(chunk_bytes))).alias("place")
    on = ["length", "fingerprint", "share", "place"]
    own = F.pmod(F.xxhash64("doc_id", "version"), F.col("shares")).cast("int")
    followers = texts.filter(~F.col("leads")).select("*", own.alias("share")).select("*", place)
    leaders = texts.filter("leads").dropDuplicates(["length", "fingerprint"]).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    ).select("*", place)
    piece = _chunk("text", F.col("place"), chunk_bytes)
    pairs = followers.select("doc_id", "version", *on, piece.alias("chunk")).join(
        leaders.select(*on, piece.alias("leader_chunk")), on
    )
    return pairs.filter(F.col("chunk") != F.col("leader_chunk")).select("doc_id", "version").distinct()


def _grouped(docs: DataFrame, prints: DataFrame, chunk_bytes: int) -> DataFrame:
    """``prints`` with the size and leader of each row's group of equal texts."""
    order = F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id", "version")
    groups = stored(
        prints.groupBy("length", "fingerprint").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("group_size"), F.max(order).alias("leader")
        ).filter("rows > 1"), "fingerprint-groups",
    )
    linked = stored(
        prints.join(groups, ["length", "fingerprint"], "left").withColumns({
            "leads": F.coalesce(order == F.col("leader"), F.lit(True)),
            "keep_id": F.when(F.col("leader").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id")),
            "group_size": F.coalesce("group_size", "copies"),
        }).drop("leader"), "fingerprint-members",
    )
    unequal = stored(_unequal(docs, linked, chunk_bytes), "unequal-texts")
    if unequal.isEmpty():
        return linked
    # Different texts with one fingerprint: those like the leader stay, and the others form groups of their own.
    parts = [
        stored(prints.join(unequal, _same_row(prints, unequal), how), "fingerprints") for how in ("left_anti", "left_semi")
    ]
    return _grouped(docs, parts[0], chunk_bytes).unionByName(_grouped(docs, parts[1], chunk_bytes))


def exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, moduli: Sequence[tuple[int, int]] = MODULI
) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Returns ``(doc_id, version, keep_id, group_size, kept)`` with one row per
    document.  The row with the largest id of each group is kept; an id that is
    null comes last.  Null texts count as empty ones.  Of repeated rows, one at
    most is kept; rows that have one id count as repeated when their texts have
    the same length and hash (``version``).  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, chunk_bytes, moduli), "fingerprints")
    return _grouped(docs, prints, chunk_bytes).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    ).select("doc_id", "version", "keep_id", "group_size", (F.col("leads") & (F.col("copy") == 1)).alias("kept"))


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, text_sha256)`` of each row's text with A-Z lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [hashlib.sha256(t.as_py().lower()).hexdigest() for t in b.column(2)]
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(found, pa.string())], ["doc_id", "version", "text_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _keyed(docs).withColumn("text", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, version long, text_sha256 string"
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    docs = corpus_table(spark, base_dir, "documents")
    found, digests = exact_duplicates(docs), text_digests(docs).distinct()
    return found.join(digests, _same_row(found, digests)).select(
        found["doc_id"], "keep_id", "group_size", "kept", "text_sha256"
    )


# The same result in DuckDB's SQL.
DOCUMENT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS body FROM documents)
WINDOW same AS (PARTITION BY body)
"""
