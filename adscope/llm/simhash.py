"""Near-duplicate documents by SimHash fingerprints and Golay-code keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table, stored
from adscope.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# The binary (23, 12) Golay code by its generator polynomial.  Every 23-bit
# word lies within three bits of exactly one codeword.
_GOLAY_BITS, _GOLAY_CHECKS, _GOLAY_GENERATOR = 23, 11, 0b110001110101
# A 64-bit fingerprint in three segments, each padded to a Golay word.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HASH_ROWS = 1 << 16
# Keys with more fingerprints than this are split by finer keys.
CROWDED = 4_096
# Three differing bits leave at least five of a fingerprint's eight bytes equal.
_EQUAL_BYTES = 5


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle; a text without words has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8").lower().split()
    if not tokens:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(tokens) < words:
        hashes = [digest(b" ".join(tokens), SEED)]
    else:
        hashes = [digest(b" ".join(s), SEED) for s in zip(*(tokens[i:] for i in range(words)))]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _HASH_ROWS):
        part = np.array(hashes[i : i + _HASH_ROWS], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document's ``(doc_id, version, fingerprint long)``.

    ``version`` is a hash of the text, which tells rows with one id apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([fingerprint(t, words) for t in b.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns[:2], found], ["doc_id", "version", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        run, f"doc_id {kind}, version long, fingerprint long"
    )


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Per bit its remainder by the generator; per remainder the nearest error."""
    remainders = []
    for bit in range(_GOLAY_BITS):
        x = 1 << bit
        for high in range(bit, _GOLAY_CHECKS - 1, -1):
            if x >> high & 1:
                x ^= _GOLAY_GENERATOR << (high - _GOLAY_CHECKS)
        remainders.append(x)
    errors = np.zeros(1 << _GOLAY_CHECKS, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(_GOLAY_BITS), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= remainders[b]
            errors[syndrome] = sum(1 << b for b in bits)
    return np.array(remainders, np.int64), errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the Golay codeword nearest to each 23-bit word."""
    remainders, errors = _golay()
    syndrome = np.zeros_like(words)
    for bit, r in enumerate(remainders):
        syndrome ^= (words >> bit & 1) * r
    return (words ^ errors[syndrome]) >> _GOLAY_CHECKS


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint as ``(row, key)``; close ones share a key.

    At most three differing bits leave two of the three segments with at most
    one difference each.  For such a segment, one side's codeword index is
    among the indices of the other side's one-bit neighbours.  So for each
    pair of segments a fingerprint gets its neighbours' indices in the one
    with its own index in the other, and the other way round.
    """
    bits = prints.view(np.uint64)
    own, near = [], []
    for start, width in _SEGMENTS:
        part = (bits >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
        flips = np.array([0, *(1 << b for b in range(width))], np.int64)
        own.append(codeword_index(part))
        near.append(codeword_index(part[:, None] ^ flips))
    keys = []
    for pair, (i, j) in enumerate(combinations(range(len(_SEGMENTS)), 2)):
        keys.append(pair << 24 | near[i] << 12 | own[j][:, None])
        keys.append(pair << 24 | own[i][:, None] << 12 | near[j])
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    first = np.ones(keys.shape, bool)
    first[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(first)[0], keys[first]


def linking_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of close fingerprints with equal keys, as a few links.

    ``keys`` are sorted.  All pairs of a key are compared, but a pair is
    returned only where it connects fingerprints not connected so far, so the
    links of a group grow with its members and not with its pairs.
    """
    bits = prints.view(np.uint64)  # of a signed number, only the magnitude's bits would be counted
    label = np.arange(len(keys))
    left, right = [], []
    at, step = label[:-1], 1
    at = at[keys[at] == keys[at + 1]]
    while len(at):
        to = at + step
        new = (label[at] != label[to]) & (np.bitwise_count(bits[at] ^ bits[to]) <= max_bits)
        if new.any():
            a, b = at[new], to[new]
            left.append(a)
            right.append(b)
            while (label[a] != label[b]).any():
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                label = label[label]
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def finer_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One key for every choice of five bytes, as ``(row, key)``.

    Fingerprints that differ in at most three bits share a key, like those of
    ``fuzzy_keys``.  These keys are more, but each holds 40 bits of the
    fingerprint, so that even a dense group of near copies is spread thinly.
    """
    chosen = list(combinations(range(8), _EQUAL_BYTES))
    masks = np.array([sum(0xFF << 8 * i for i in places) for places in chosen], np.uint64)
    # The bytes left out hold the number of the choice, which keeps choices apart.
    numbers = np.arange(len(chosen), dtype=np.uint64) * np.uint64(0x0101010101010101)
    keys = prints.view(np.uint64)[:, None] & masks | ~masks & numbers
    return np.repeat(np.arange(len(prints)), len(chosen)), keys.ravel().view(np.int64)


def _keyed(prints: DataFrame, keys_of: Callable) -> DataFrame:
    """Each fingerprint with all its keys: ``(key, fingerprint)``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = b.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), _HASH_ROWS // 8):
                part = values[i : i + _HASH_ROWS // 8]
                row, key = keys_of(part)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row])], ["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(emit, "key long, fingerprint long")


def _linked(keyed: DataFrame, max_bits: int, crowded: float) -> DataFrame:
    """Links within each key; members of a crowded key come back with a null ``v``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.int64)
        passing = None
        for b in _then_none(batches):
            if b is not None:
                keys = np.concatenate([keys, b.column(0).to_numpy(zero_copy_only=False)])
                prints = np.concatenate([prints, b.column(1).to_numpy(zero_copy_only=False)])
            if not len(keys):
                continue
            values, sizes = np.unique(keys, return_counts=True)
            # A crowded key is passed on as it arrives, so a task never holds all of it.
            crowd = np.repeat((sizes > crowded) | (values == passing if passing is not None else False), sizes)
            passing = int(keys[-1]) if crowd[-1] else None
            whole = ~crowd & ((keys != keys[-1]) | (b is None))
            u, v = linking_pairs(keys[whole], prints[whole], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(prints[whole][u]), pa.array(prints[whole][v])], ["u", "v"])
            alone = pa.array(prints[crowd])
            yield pa.RecordBatch.from_arrays([alone, pa.nulls(len(alone), pa.int64())], ["u", "v"])
            waiting = ~crowd & ~whole
            keys, prints = keys[waiting], prints[waiting]

    return keyed.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(link, "u long, v long")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``(u, v)`` that connect all fingerprints within ``max_bits`` bits.

    ``prints(fingerprint)`` holds distinct values.  ``max_bits`` is at most 3,
    the reach of the keys.  Fingerprints that share a Golay key with more than
    ``crowded`` others are compared by finer keys instead, which lose no link
    either and spread a large group of near copies over many tasks.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints that differ in at most 3 bits")
    first = stored(_linked(_keyed(prints, fuzzy_keys), max_bits, crowded), "fingerprint-links")
    dense = first.filter("v is null").select(F.col("u").alias("fingerprint")).distinct()
    return first.filter("v is not null").unionByName(_linked(_keyed(dense, finer_keys), max_bits, float("inf")))


def _then_none(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """Fingerprints with the smallest fingerprint of their group as ``component``."""
    prints = stored(fingerprints(docs, words), "fingerprints")
    classes = stored(prints.select("fingerprint").distinct(), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes, max_bits)).withColumnRenamed("node", "linked")
    # Only fingerprints with a link are in groups; the others stand alone.
    return prints.join(groups, F.col("fingerprint") == F.col("linked"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    ).drop("linked")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are connected by small differences.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; a group is everything reachable over such links.  Equal fingerprints
    are searched once, so copies add nothing to the search.

    Null and empty texts have fingerprint zero and link like any other.
    Documents with a null id are grouped but name a group only if all of its
    ids are null.  Repeated rows stay repeated; other columns are ignored.
    Returns ``(doc_id, fingerprint long, component_id)``, where component_id is
    the smallest doc_id of the group.
    """
    grouped = _grouped(docs, words, max_bits)
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "component").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    It is the one with the smallest id; ids that are null come last, and a
    hash of the text decides between rows with one id.  A row that repeats the
    id and text of the kept one goes too.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    kept = (
        _grouped(docs, words, max_bits).groupBy("component").agg(F.min(order).alias("kept"))
        .select("kept.doc_id", "kept.version").toDF("kept_id", "kept_version")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("version"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("version") == F.col("kept_version"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "version"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with hexadecimal fingerprints."""
    found = near_duplicates(corpus_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
