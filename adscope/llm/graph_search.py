"""Approximate nearest neighbours with navigable small-world graphs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table, stored

NEAREST = 20
# Vectors are dealt to at least this many graphs, and to more where a graph
# would otherwise hold more than SHARD_VECTORS.
SHARDS = 8
SHARD_VECTORS = 200_000
DEGREE = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
QUERY_BLOCK = 20_000
# Each layer of a graph holds one in this many vectors of the layer below.
_LAYER_RATIO = 16
_TOGETHER = 256
_EXPANDED = 4


@dataclass
class LayeredGraph:
    """A hierarchical small-world graph over the rows of ``vectors``.

    Layer ``i`` spans the first ``len(layers[i])`` rows, so a row has the same
    number in every layer; ``layers[i][row]`` holds its neighbours, padded
    with -1.  The last layer spans all rows.  Nearness is the inner product of
    rows that were extended to equal length, where it orders as distance does.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` nearest rows found for each query, nearest first."""
        found = []
        for at in range(0, len(queries), _TOGETHER):
            part = queries[at : at + _TOGETHER]
            entry = _closest(self.vectors[: len(self.layers[0])], part, 1)
            for layer in self.layers[1:-1]:
                entry = _walk(self.vectors, layer, part, entry, 8)[:, :1]
            found.append(_walk(self.vectors, self.layers[-1], part, entry, width))
        return np.concatenate(found) if found else np.zeros((0, width), np.int64)


def _closest(vectors: np.ndarray, queries: np.ndarray, n: int) -> np.ndarray:
    return np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :n]


def _walk(vectors: np.ndarray, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> np.ndarray:
    """Best-first search of one layer for many queries in step.

    Every query keeps its ``width`` best rows and expands those not yet
    expanded, a few at a time, until all of them are.
    """
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(layer) + 1), bool)  # the last place stands for padding
    seen[:, -1] = True
    seen[rows, entry] = True
    pool = np.full((n, width), -1)
    score = np.full((n, width), -np.inf, np.float32)
    pool[:, : entry.shape[1]] = entry
    score[:, : entry.shape[1]] = np.einsum("qd,qkd->qk", queries, vectors[entry])
    opened = pool < 0
    while len(active := np.nonzero(~opened.all(axis=1))[0]):
        waiting = np.where(opened[active], -np.inf, score[active])
        pick = np.argpartition(-waiting, min(_EXPANDED, width - 1), axis=1)[:, :_EXPANDED]
        valid = np.take_along_axis(waiting, pick, axis=1) > -np.inf
        opened[active[:, None], pick] = True
        near = layer[np.where(valid, pool[active[:, None], pick], 0)]
        near = np.where(valid[:, :, None], near, -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        value = np.einsum("qd,qkd->qk", queries[active], vectors[near])
        value[near < 0] = -np.inf
        every = np.concatenate([score[active], value], axis=1)
        best = np.argpartition(-every, width - 1, axis=1)[:, :width]
        score[active] = np.take_along_axis(every, best, axis=1)
        pool[active] = np.take_along_axis(np.concatenate([pool[active], near], axis=1), best, axis=1)
        opened[active] = np.take_along_axis(
            np.concatenate([opened[active], near < 0], axis=1), best, axis=1
        )
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(pool, order, axis=1)


def _spread(vectors: np.ndarray, row: int, near: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` of ``near``, nearest first, that lead in different ways.

    A candidate is passed over while an already chosen one is nearer to it
    than ``row`` is; those passed over fill the places that are left.
    """
    to_row = vectors[near] @ vectors[row]
    between = vectors[near] @ vectors[near].T
    chosen: list[int] = []
    for i in np.argsort(-to_row, kind="stable"):
        if len(chosen) == degree:
            break
        if not chosen or (between[i, chosen] <= to_row[i]).all():
            chosen.append(i)
    if len(chosen) < degree:
        rest = np.setdiff1d(np.arange(len(near)), chosen)
        chosen.extend(rest[np.argsort(-to_row[rest], kind="stable")][: degree - len(chosen)])
    return near[np.array(chosen, np.int64)]


def build_graph(vectors: np.ndarray, degree: int = DEGREE, width: int = BUILD_WIDTH) -> LayeredGraph:
    """Build the layers from the smallest down, adding rows in growing batches."""
    sizes = [len(vectors)]
    while sizes[0] > 4 * _LAYER_RATIO:
        sizes.insert(0, sizes[0] // _LAYER_RATIO)
    graph = LayeredGraph(vectors, [])
    for size in sizes:
        slots = 2 * degree
        layer = np.full((size, slots), -1)
        done = 0
        if graph.layers:  # the rows of the layer above come with their links
            done = len(graph.layers[-1])
            layer[:done] = graph.layers[-1]
        graph.layers.append(layer)
        while done < size:
            batch = np.arange(done, min(size, max(2 * _LAYER_RATIO, min(2 * done, done + 4 * _TOGETHER))))
            near = _closest(vectors[batch], vectors[batch], degree + 1) + done
            if done:
                graph.layers[-1] = layer[:done]
                if len(graph.layers) == 1:
                    old = _closest(vectors[:done], vectors[batch], min(width, done))
                else:
                    old = graph.search(vectors[batch], min(width, done))
                near = np.concatenate([near, old], axis=1)
            for row, candidates in zip(batch, near):
                candidates = candidates[(candidates >= 0) & (candidates != row)]
                if len(candidates):
                    picked = _spread(vectors, row, candidates, degree)
                    layer[row, : len(picked)] = picked
            _link_back(vectors, layer, batch, degree)
            done = int(batch[-1]) + 1
        graph.layers[-1] = layer
    return graph


def _link_back(vectors: np.ndarray, layer: np.ndarray, batch: np.ndarray, degree: int) -> None:
    """Give the neighbours of newly added rows a link back to them."""
    target = layer[batch, :degree].ravel()
    source = np.repeat(batch, degree)[target >= 0]
    target = target[target >= 0]
    order = np.argsort(target, kind="stable")
    rows, first = np.unique(target[order], return_index=True)
    for row, new in zip(rows, np.split(source[order], first[1:])):
        have = layer[row][layer[row] >= 0]
        both = np.union1d(have, new)
        both = both[both != row]
        if len(both) > layer.shape[1]:
            both = _spread(vectors, row, both, layer.shape[1])
        layer[row] = -1
        layer[row, : len(both)] = both


def _distinct_vectors(embeddings: DataFrame, nearest: int) -> DataFrame:
    """Each usable vector once, with the smallest ids that hold it.

    Of equal vectors only the ``nearest + 1`` smallest ids can be in a result,
    since ties go to smaller ids and a query leaves out just itself.
    """
    usable = (
        F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    vectors = (
        embeddings.select("vec_id", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector"))
        .filter(usable)
    )
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.distinct().withColumn("place", place).filter(F.col("place") <= nearest + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    nearest: int = NEAREST,
    shards: int | None = None,
    search_width: int = SEARCH_WIDTH,
) -> DataFrame:
    """Find the ``nearest`` vectors of largest inner product for each query.

    ``embeddings`` and ``queries`` hold ``vec_id`` and ``embedding``; a query's
    own id is never in its result.  Distinct vectors are dealt by their hash to
    ``shards``, by default as many as keep each within a task's memory.  Each shard has one layered graph, written to the shared
    folder as flat arrays, and is searched by all queries in blocks; the
    shards' results are merged.  Equal vectors are one point of the graph, so
    a large group of copies neither crowds it nor any task.

    Vectors that are null or empty, all zero, or hold a null or non-finite
    component take no part, and neither do null ids.  Repeated rows count
    once.  All usable vectors must have one length.  Other columns are ignored.
    Returns ``(query_id, rank, vec_id, score)`` with the inner product in
    double precision, ties to the smaller vec_id.
    """
    points = stored(_distinct_vectors(embeddings, nearest), "distinct-vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, limit = points.agg(F.count(F.lit(1)), F.coalesce(F.max(length), F.lit(0.0))).first()
    shards = shards or max(SHARDS, -(-count // SHARD_VECTORS))
    points = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def index(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sample(frac=1, random_state=0)
        vectors = np.stack(part["vector"].to_numpy())
        missing = np.sqrt(np.maximum(limit - (vectors**2).sum(axis=1, keepdims=True), 0))
        graph = build_graph(np.concatenate([vectors, missing], axis=1).astype(np.float32))
        return pd.DataFrame({
            "shard": part["shard"].iloc[:1].to_numpy(),
            "vectors": [vectors.ravel()],
            "ids": [list(part["ids"])],
            "sizes": [[len(x) for x in graph.layers]],
            "neighbours": [np.concatenate([x.ravel() for x in graph.layers]).astype(np.int32)],
        })

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    graphs = stored(
        points.groupBy("shard").applyInPandas(
            index,
            f"shard int, vectors array<double>, ids array<array<{kind}>>, sizes array<int>, neighbours array<int>",
        ),
        "vector-graphs",
    )
    asked = _distinct_vectors(queries, 0).select("vector")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.hash("vector"), F.lit(blocks)))
    ways = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    copies = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or graph.empty:
            return pd.DataFrame({"vector": [], "found": []})
        g = graph.iloc[0]
        queries = np.stack(asked["vector"].to_numpy())
        vectors = g["vectors"].reshape(len(g["ids"]), -1)
        flat, layers = g["neighbours"].reshape(-1, 2 * DEGREE), []
        for size in g["sizes"]:
            layers.append(flat[:size])
            flat = flat[size:]
        missing = np.sqrt(np.maximum(limit - (vectors**2).sum(axis=1, keepdims=True), 0))
        whole = LayeredGraph(np.concatenate([vectors, missing], axis=1).astype(np.float32), layers)
        extended = np.pad(queries, ((0, 0), (0, 1))).astype(np.float32)
        found = []
        for query, rows in zip(queries, whole.search(extended, search_width)):
            rows = rows[rows >= 0]
            scores = vectors[rows] @ query
            near = [(-s, i) for s, row in zip(scores.tolist(), rows) for i in g["ids"][row]]
            found.append([{"score": -s, "vec_id": i} for s, i in sorted(near)[: nearest + 1]])
        return pd.DataFrame({"vector": asked["vector"], "found": found})

    near = f"array<struct<score:double,vec_id:{kind}>>"
    merged = (
        ways.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block"))
        .applyInPandas(search, f"vector array<double>, found {near}")
        .groupBy("vector").agg(F.flatten(F.collect_list("found")).alias("found"))
    )
    best = F.array_sort(F.transform("found", lambda x: F.struct((-x["score"]).alias("far"), x["vec_id"].alias("vec_id"))))
    results = merged.select("vector", F.slice(best, 1, nearest + 1).alias("best"))
    each = queries.select(
        F.col("vec_id").alias("query_id"),
        F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector"),
    ).filter(F.col("query_id").isNotNull()).distinct()
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, nearest)
    return (
        each.join(results, "vector")
        .select("query_id", F.posexplode(others).alias("place", "near"))
        .select(
            "query_id", (F.col("place") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"),
            (-F.col("near.far")).alias("score"),
        )
    )


def neighbours_of_every_twentieth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest neighbours among all embeddings of those whose id divides by 20."""
    embeddings = corpus_table(spark, base_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(F.col("vec_id") % 20 == 0))
