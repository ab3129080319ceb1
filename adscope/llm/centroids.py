"""Centroid clustering of integer vectors through dictionaries of subvectors.

Vectors are cut into short blocks of dimensions.  Among many vectors a block
takes few different values, so each shard of vectors keeps its different
subvectors once and every vector as a row of codes.  A round then computes the
distance of each different subvector to each centroid once, and a vector's
distance is the sum of the entries that its codes name.  All arithmetic is on
integers, so distances, ties and centroids are exact and do not depend on how
the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table, stored

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
SEED = 1
# Dimensions that share a dictionary, and vectors that do.
BLOCK = 2
SHARD_VECTORS = 1 << 15
# Larger components could overflow the 64 bits of a squared distance.
LARGEST = 1 << 26

_SHARD = "ids array<{kind}>, codes array<int>, sizes array<int>, subvectors array<long>"


def integer_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector array<long>)`` with each component as ``floor(scale * x)``.

    Vectors of another length and those with a null or non-finite component
    are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.abs(v.cast("double")) < float("inf"))  # not a number counts as greater
    return embeddings.filter((F.size(x) == dimensions) & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")
    )


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of the hashes."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(name.alias("hash"), "vector").orderBy(F.asc_nulls_last("hash"), "vector").limit(clusters)
    return np.array([r.vector for r in rows.collect()], np.int64)


def encode(matrix: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each row as one code per block, and each block's different subvectors."""
    codes, subvectors = [], []
    for at in range(0, matrix.shape[1], block):
        values, code = np.unique(matrix[:, at : at + block], axis=0, return_inverse=True)
        codes.append(code.ravel())
        subvectors.append(values)
    return np.stack(codes, axis=1), subvectors


def nearest(codes: np.ndarray, subvectors: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each encoded vector's nearest centroid and squared distance; ties go to the smaller number."""
    total = np.zeros((len(codes), len(centroids)), np.int64)
    at = 0
    for b, values in enumerate(subvectors):
        part = centroids[:, at : at + values.shape[1]]
        total += ((values[:, None, :] - part) ** 2).sum(axis=2)[codes[:, b]]
        at += values.shape[1]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(codes)), cluster]


def _shards(vectors: DataFrame, block: int) -> DataFrame:
    """The vectors in shards of bounded size, each with its own dictionaries."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for b in batches:
            waiting.append(b)
            rows += len(b)
            if rows >= SHARD_VECTORS:
                yield shard(waiting)
                waiting, rows = [], 0
        if rows:
            yield shard(waiting)

    def shard(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        if np.abs(matrix).max() > LARGEST:
            raise ValueError(f"components beyond {LARGEST} have no exact 64-bit distance")
        codes, subvectors = encode(matrix, block)
        columns = [
            table["vec_id"].combine_chunks(), codes.ravel().astype(np.int32),
            np.array([len(v) for v in subvectors], np.int32), np.concatenate([v.ravel() for v in subvectors]),
        ]
        lists = [pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for c in columns]
        return pa.RecordBatch.from_arrays(lists, ["ids", "codes", "sizes", "subvectors"])

    return vectors.select("vec_id", "vector").mapInArrow(run, _SHARD.format(kind=kind))


def _decoded(batch: pa.RecordBatch, block: int, dimensions: int) -> Iterator[tuple]:
    """Per shard of a batch its ids, codes and subvectors."""
    for i in range(len(batch)):
        ids, codes, sizes, flat = (batch.column(c)[i].values for c in range(4))
        subvectors, at = [], 0
        for b, size in enumerate(sizes.to_numpy()):
            width = min(block, dimensions - b * block)
            subvectors.append(flat.to_numpy()[at : at + size * width].reshape(size, width))
            at += size * width
        yield ids, codes.to_numpy().reshape(len(ids), -1), subvectors


def _moved(shards: DataFrame, centroids: np.ndarray, block: int) -> np.ndarray:
    """Centroids after one round; one that no vector is nearest to stays.

    Each task returns one sum per centroid and dimension, so what reaches the
    driver does not grow with the vectors.
    """
    clusters, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(clusters, np.int64)
        for batch in batches:
            for _, codes, subvectors in _decoded(batch, block, dimensions):
                cluster, _ = nearest(codes, subvectors, centroids)
                counts += np.bincount(cluster, minlength=clusters)
                for b, values in enumerate(subvectors):
                    uses = np.bincount(cluster * len(values) + codes[:, b], minlength=clusters * len(values))
                    sums[:, b * block : b * block + values.shape[1]] += uses.reshape(clusters, -1) @ values
        where = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (*where, sums.ravel(), counts[where[0]])], ["cluster", "dimension", "total", "n"]
        )

    parts = shards.mapInArrow(run, "cluster long, dimension long, total long, n long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if r.n:
            moved[r.cluster, r.dimension] = r.total // r.n
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, block: int = BLOCK
) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors(vec_id, vector array<long>)`` to centroids moved ``rounds`` times.

    Returns ``(vec_id, cluster int, distance long)`` with one row per row of
    ``vectors``, and the final centroids.  Vectors must have one length and no
    nulls, as ``integer_vectors`` returns them, and components of at most
    ``LARGEST``; larger ones end in an error.  With fewer vectors than
    ``clusters`` there are as many centroids as vectors, and an empty table
    gives none.  Repeated rows count each time; a null id is clustered like any
    other and is chosen last as a first centroid.  Other columns are ignored.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    shards = stored(_shards(vectors, block), "vector-shards")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = _moved(shards, centroids, block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, codes, subvectors in _decoded(batch, block, centroids.shape[1]):
                cluster, distance = nearest(codes, subvectors, centroids)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    return shards.mapInArrow(run, f"vec_id {kind}, cluster int, distance long"), centroids


def _of_cluster(values: dict[int, object], kind: str) -> Column:
    """The row's cluster's entry of ``values``, which has one per cluster."""
    entries = [F.lit(values.get(c)).cast(kind) for c in range(max(values, default=0) + 1)]
    return F.element_at(F.array(*entries), F.col("cluster") + 1)


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of all embeddings with their inertia and a digest of each centroid."""
    found, centroids = cluster_vectors(integer_vectors(corpus_table(spark, base_dir, "embeddings")))
    found = stored(found, "vector-clusters")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    components = {c: ",".join(map(str, centroid.tolist())) for c, centroid in enumerate(centroids)}
    return found.select(
        "*",
        _of_cluster(inertia, "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.sha2(_of_cluster(components, "string"), 256).alias("centroid_sha256"),
    )
