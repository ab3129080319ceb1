"""Jobs that learn device propensities from past viewing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.functions.columns import epoch_micros, ts
from adscope.operators import lift as L
from adscope.operators import propensity as P
from adscope.plans.common import (
    DEFAULT_APP, DEFAULT_COUNTRY, DEFAULT_END, DEFAULT_START, prepare,
)
from adscope.plans.universe import build_universe_v1, current_identity_map
from adscope.plans.usage import build_app_usage
from adscope.sources.tables import Sources


def _inputs(spark, base_dir, start, end, country, app_name, history_days):
    src = Sources(spark, base_dir)
    raw = src.device_map
    dedup = current_identity_map(src)
    universe = build_universe_v1(src, start, end, country, dedup).checkpoint()
    usage = build_app_usage(src, start, end, country, app_name, universe, dedup)
    features = P.history_features(
        universe, src.ad_deliveries, src.app_sessions, src.app_opens, raw, dedup,
        src.app_catalog, app_name, start, history_days,
    ).checkpoint()
    return src, universe, usage, features


def conversion_training_data(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP, history_days: int = 28,
) -> DataFrame:
    """Per universe device: past-viewing features and whether it converted."""
    prepare(spark)
    _, _, usage, features = _inputs(spark, base_dir, start, end, country, app_name, history_days)
    return P.label_converters(features, usage.select("device_id"))


def conversion_propensity_scores(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP, history_days: int = 28,
) -> DataFrame:
    """Each universe device's modelled chance of using the advertised app.

    The model learns from the converters of the equally long period just
    before, and scores devices by the weeks before ``start``, so it knows
    nothing of the period itself.  Output ``device_id, converted, score``.
    """
    prepare(spark)
    length = epoch_micros(ts(end)) - epoch_micros(ts(start)) + 1
    earlier_start, earlier_end = spark.range(1).select(
        F.timestamp_add("MICROSECOND", -length, ts(start)), F.timestamp_add("MICROSECOND", F.lit(-1), ts(start))
    ).first()
    past, present = (
        conversion_training_data(spark, base_dir, lo, hi, country, app_name, history_days)
        for lo, hi in ((earlier_start, earlier_end), (start, end))
    )
    return P.conversion_propensity(past, present)


def propensity_adjusted_lift(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP, history_days: int = 28,
) -> DataFrame:
    """Per campaign, conversion lift with unexposed devices matched by exposure propensity."""
    prepare(spark)
    src, universe, usage, features = _inputs(
        spark, base_dir, start, end, country, app_name, history_days
    )
    impressions = L.period_impressions(src.ad_deliveries, start, end, country)
    return P.propensity_adjusted_lift(features, impressions, universe, usage.select("device_id"))
