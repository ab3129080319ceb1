"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.llm.storage import stored
from adscope.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(u, v)`` with the smallest node it reaches.

    Rows with a null end and loops are ignored, repeated edges count once.
    Returns ``(node, component)`` for nodes that have an edge to another node.
    """
    grouped = component_groups(edges.filter(F.col("u") != F.col("v")))
    names = grouped.groupBy("group").agg(F.min("node").alias("component"))
    return grouped.join(names, "group").select("node", "component")


def component_groups(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges(u, v)`` with a number that their component shares.

    Nodes are contracted at random (Bögeholz, Brand and Todor, 2020): in each
    round every node is merged into its smallest neighbour, and the merged
    nodes get new random numbers.  A round leaves at most three quarters of
    the nodes that still have an edge, as an average, so all rounds together
    read and write a fixed multiple of the edges, however long a chain is.
    There is no cap on the number of rounds.

    Nodes are numbers throughout; their own values are read at the start and
    joined once at the end.  Each round is kept in the cluster's shared
    folder, so a lost executor never costs more than one round.  Rows with a
    null end are ignored.  A node that has only a loop is a group of its own.
    Returns ``(node, group)``.
    """
    shared_dir(edges.sparkSession)
    ends = edges.filter(F.col("u").isNotNull() & F.col("v").isNotNull()).select("u", "v")
    nodes, seed = _numbered(ends, 0), 0
    while not nodes.filter(F.col("node") != F.col("other")).isEmpty():
        seed += 1
        nodes = _numbered(ends, seed)
    left = stored(_without_repeats(ends.select(_number("u", seed).alias("u"), _number("v", seed).alias("v"))), "edges")
    rounds = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Of one number, xxhash64 is a permutation: merged nodes stay different.
        merged = stored(
            both.groupBy("u").agg(F.xxhash64(F.least("u", F.min("v"))).alias("into")).withColumnRenamed("u", "id"), "merged"
        )
        rounds.append(merged)
        left = stored(_without_repeats(
            left.join(merged.toDF("u", "a"), "u").join(merged.toDF("v", "b"), "v").select(F.col("a").alias("u"), F.col("b").alias("v"))
        ), "edges")
    if not rounds:
        return nodes.select("node", F.col("id").alias("group"))
    groups = rounds.pop()
    later = 1
    for merged in reversed(rounds):
        following = groups.toDF("into", "last")
        groups = merged.join(following, "into", "left").select(
            "id", F.coalesce("last", _renumbered("into", later)).alias("into")
        )
        later += 1
    return stored(
        nodes.join(groups, "id", "left").select("node", F.coalesce("into", _renumbered("id", later)).alias("group")), "groups"
    )


def _number(node: str, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), node)


def _renumbered(number: str, times: int) -> F.Column:
    """What a node that is merged no more is called after some further rounds."""
    column = F.col(number)
    for _ in range(times):
        column = F.xxhash64(column)
    return column


def _numbered(ends: DataFrame, seed: int) -> DataFrame:
    """Each node once with its number; ``other`` differs if two nodes got the same one."""
    node = ends.select(F.explode(F.array("u", "v")).alias("node"))
    return stored(
        node.groupBy(_number("node", seed).alias("id")).agg(F.min("node").alias("node"), F.max("node").alias("other")), "nodes"
    )


def _without_repeats(edges: DataFrame) -> DataFrame:
    """Each edge between different nodes once, whatever its direction."""
    return edges.filter(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
