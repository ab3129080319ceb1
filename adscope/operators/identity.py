"""The identity map: deduplication, quality counts and connected clusters.

The raw map links a TV's hardware id and its pseudonymous token to an
advertising id and its token (the device id, the audience key).  It is many
to many: a replaced board gives an ad id several hardware ids, an ad-id reset
gives one hardware token several devices, and the same TV appears with upper-
and lower-case hardware ids that carry different tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.operators.components import component_groups
from adscope.operators.revision import pick_revision

MAP_COLUMNS = ["hardware_id", "hardware_token", "ad_id", "device_id"]


def dedup_identity_map(id_map: DataFrame) -> DataFrame:
    """One row per ad id: the row with the greatest hardware id.

    A null hardware id counts as greatest; ties go to the smallest hardware
    token, then device id, nulls last.  All null ad ids form one group.
    Comparison is binary, so case variants are different values.
    """
    return pick_revision(
        id_map.select(*MAP_COLUMNS),
        ["ad_id"],
        [
            F.desc_nulls_first("hardware_id"),
            F.asc_nulls_last("hardware_token"),
            F.asc_nulls_last("device_id"),
        ],
    )


def identity_map_quality(id_map: DataFrame) -> DataFrame:
    """One row of ambiguity counts over the raw identity map.

    Each count is a separate aggregate over a pre-aggregated key set, so no
    step holds more than one row per distinct key.
    """
    m = id_map.select(*MAP_COLUMNS)
    def scalar(df: DataFrame) -> F.Column:
        return df.agg(F.count(F.lit(1))).scalar()

    multi_hw = (
        m.filter(F.col("ad_id").isNotNull() & F.col("hardware_id").isNotNull())
        .select("ad_id", "hardware_id").distinct()
        .groupBy("ad_id").count().filter(F.col("count") >= 2)
    )
    multi_dev = (
        m.filter(F.col("hardware_token").isNotNull() & F.col("device_id").isNotNull())
        .select("hardware_token", "device_id").distinct()
        .groupBy("hardware_token").count().filter(F.col("count") >= 2)
    )
    case_variants = (
        m.filter(F.col("hardware_id").isNotNull())
        .select("hardware_id").distinct()
        .groupBy(F.lower("hardware_id").alias("folded"))
        .count().filter(F.col("count") >= 2)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long"))
    )
    return m.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("hardware_id").isNull()).alias("null_hardware_id"),
        F.count_if(F.col("ad_id").isNull()).alias("null_ad_id"),
        F.count_if(F.col("device_id").isNull()).alias("null_device_id"),
    ).select(
        "rows",
        scalar(m.distinct()).alias("distinct_rows"),
        "null_hardware_id", "null_ad_id", "null_device_id",
        scalar(multi_hw).alias("multi_hardware_ad_ids"),
        scalar(multi_dev).alias("multi_device_tokens"),
        case_variants.scalar().alias("case_variant_ids"),
    )


def identity_edges(id_map: DataFrame) -> DataFrame:
    """Undirected links ``(src, dst)`` between 'kind:value' nodes.

    Each row links its non-null nodes; a star from the row's first non-null
    node to the others connects them all, so a row of k nodes gives k - 1
    links instead of k^2.  The first of them is a loop, so that a row with a
    single node has a link too.  Repeated rows repeat their links.
    """
    nodes = [
        F.when(F.col(c).isNotNull(), F.concat(F.lit(c + ":"), F.col(c)))
        for c in MAP_COLUMNS
    ]
    arr = F.filter(F.array(*nodes), lambda x: x.isNotNull())
    rows = id_map.select(arr.alias("nodes")).filter(F.size("nodes") > 0)
    return rows.select(F.col("nodes")[0].alias("src"), F.explode("nodes").alias("dst"))


def identity_clusters(id_map: DataFrame) -> DataFrame:
    """Connected components of the identity graph, labelled by smallest node.

    However long a chain of shared identifiers is, all of it is one cluster.
    """
    nodes = component_groups(identity_edges(id_map).toDF("u", "v"))
    clusters = nodes.groupBy("group").agg(F.min("node").alias("cluster"), F.count(F.lit(1)).alias("size"))
    return nodes.join(clusters, "group").select(
        F.split_part("node", F.lit(":"), F.lit(1)).alias("kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("value"),
        "cluster",
        "size",
    )
