"""Approximate reach, frequency quantiles and top apps.

Sketch-based aggregates merge partial states across tasks, so a campaign
with a third of all deliveries costs one small sketch per task rather than
a shuffle of its devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.functions.columns import first_device, is_impression
from adscope.operators.delivery import impressions

# Relative standard deviation of the HyperLogLog++ reach sketches.
REACH_RSD = 0.01
# Accuracy of the frequency quantile sketches: rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_reach_by_campaign(deliveries: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices reached per campaign."""
    # Copies of a delivery add no device, so they need not be removed.
    imp = deliveries.filter(is_impression() & first_device().isNotNull()).select(
        "campaign_id", first_device().alias("device_id")
    )
    return imp.groupBy("campaign_id").agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("reach_estimate")
    )


def approx_frequency_quantiles(
    deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of impressions per device, per campaign.

    Per-device counts come from an exact partial aggregation; the quantiles
    come from a mergeable quantile sketch, and each is a count actually
    observed.
    """
    n = impressions(deliveries, ["campaign_id"]).filter(F.col("device_id").isNotNull()).groupBy(
        "campaign_id", "device_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    q = n.groupBy("campaign_id").agg(
        F.percentile_approx("n", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select(
        "campaign_id", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90")
    )


def approx_top_apps(sessions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` apps by session rows, repeats included.

    Counts per app are exact partial aggregates (the app list is a small
    dimension), so the reported counts carry no error at all.  The top-k
    is taken per partition before the final merge.
    """
    per_app = sessions.groupBy("app_id").agg(F.count(F.lit(1)).alias("sessions_estimate"))
    return per_app.orderBy(F.desc("sessions_estimate"), F.asc("app_id")).limit(top)
