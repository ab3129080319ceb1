"""Learned propensities: who is likely to convert, and exposure-adjusted lift.

Features describe each universe device's viewing behaviour *before* the
report period (impressions, app opens, sessions and minutes, the measured
app's past minutes), so nothing the period itself decides leaks into them.
Models are Spark ML logistic regressions trained on the cluster; features
are per-device aggregates built with partial aggregation and joins keyed by
device.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.functions.columns import first_device, is_impression, minutes_crossed, ts
from adscope.operators.lift import exposures_in_universe
from adscope.operators.usage import app_ids_named, qualifying_sessions

FEATURES = [
    "hist_impressions", "hist_campaigns", "hist_opens", "hist_open_apps",
    "hist_sessions", "hist_minutes", "hist_apps", "hist_target_minutes",
]
# Propensity strata: scores are cut into this many bins of about equal size.
STRATA = 10


def history_features(
    universe: DataFrame,
    deliveries: DataFrame,
    sessions: DataFrame,
    app_opens: DataFrame,
    raw_map: DataFrame,
    dedup_map: DataFrame,
    apps: DataFrame,
    app_name: str,
    start,
    history_days: int = 28,
) -> DataFrame:
    """Per universe device, viewing behaviour in the ``history_days`` before ``start``."""
    lo = F.timestamp_add("DAY", F.lit(-history_days), ts(start))
    hi = ts(start)
    in_hist = (F.col("partition_ts") >= lo) & (F.col("partition_ts") < hi)
    devices = universe.filter(F.col("device_id").isNotNull()).select("device_id").distinct()
    hm = dedup_map.select("hardware_token", "device_id").filter(
        F.col("hardware_token").isNotNull() & F.col("device_id").isNotNull()
    )
    rm = raw_map.select("hardware_token", "device_id").filter(
        F.col("hardware_token").isNotNull() & F.col("device_id").isNotNull()
    )
    imp = deliveries.filter(in_hist & is_impression()).select(
        "delivery_id", "campaign_id", first_device().alias("device_id")
    ).distinct().filter(F.col("device_id").isNotNull())
    f_imp = imp.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("hist_impressions"),
        F.count_distinct("campaign_id").alias("hist_campaigns"),
    )
    opens = app_opens.filter(in_hist).groupBy("hardware_token").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("app_id").alias("apps")
    )
    f_open = opens.join(rm, "hardware_token").groupBy("device_id").agg(
        F.sum("n").alias("hist_opens"),
        F.size(F.array_distinct(F.flatten(F.collect_list("apps")))).alias("hist_open_apps"),
    )
    target = app_ids_named(apps, app_name).withColumn("is_target", F.lit(True))
    s = qualifying_sessions(sessions.filter(in_hist)).join(target, "app_id", "left").select(
        "hardware_token", "app_id", "is_target",
        minutes_crossed("start_ts", "end_ts").alias("minutes"),
    )
    per_token = s.groupBy("hardware_token").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("minutes").alias("minutes"),
        F.collect_set("app_id").alias("apps"),
        F.sum(F.when(F.col("is_target"), F.col("minutes")).otherwise(0)).alias("target_minutes"),
    )
    f_sess = per_token.join(hm, "hardware_token").groupBy("device_id").agg(
        F.sum("n").alias("hist_sessions"),
        F.sum("minutes").alias("hist_minutes"),
        F.size(F.array_distinct(F.flatten(F.collect_list("apps")))).alias("hist_apps"),
        F.sum("target_minutes").alias("hist_target_minutes"),
    )
    out = devices.join(f_imp, "device_id", "left").join(f_open, "device_id", "left").join(
        f_sess, "device_id", "left"
    )
    return out.select(
        "device_id", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES]
    )


def propensity_model(label: str) -> Pipeline:
    """A regularized logistic regression of ``label`` on the history features.

    The regression standardizes features internally, so no separate scaling
    pass over the data is needed.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01,
                           standardization=True),
    ])


def fit_and_score(features: DataFrame, label: str, scored: DataFrame | None = None) -> DataFrame:
    """Fit a logistic propensity model of ``label`` and score every row, or those of ``scored``."""
    model = propensity_model(label).fit(features.withColumn(label, F.col(label).cast("double")))
    return model.transform(features if scored is None else scored).withColumn(
        "score", vector_to_array("probability")[1]
    ).drop("features", "rawPrediction", "probability", "prediction")


def label_converters(features: DataFrame, converters: DataFrame) -> DataFrame:
    """Features with ``converted`` = 1 for devices among ``converters``, else 0."""
    conv = converters.select("device_id").distinct().withColumn("converted", F.lit(1))
    return features.join(conv, "device_id", "left").withColumn(
        "converted", F.coalesce("converted", F.lit(0))
    )


def conversion_propensity(past: DataFrame, present: DataFrame) -> DataFrame:
    """Each present device's modelled chance of converting, learned from a past period.

    Both tables hold features and ``converted``; what happened in the present
    period plays no part in its own scores.
    """
    scored = fit_and_score(past, "converted", present)
    return scored.select("device_id", F.col("converted").cast("boolean").alias("converted"), "score")


def propensity_adjusted_lift(
    features: DataFrame,
    impressions: DataFrame,
    universe: DataFrame,
    converters: DataFrame,
    strata: int = STRATA,
) -> DataFrame:
    """Per campaign, lift after matching exposed and unexposed devices by propensity.

    One model learns each device's propensity to be exposed (to any
    campaign) from its past viewing.  Devices are cut at score quantiles into
    up to ``strata`` bins; within one, exposed and unexposed devices watched
    alike.
    A campaign's expected unexposed rate weights each bin's unexposed
    conversion rate by the campaign's exposed devices in that bin.
    """
    per_campaign = (
        exposures_in_universe(impressions, universe).select("campaign_id", "device_id").distinct().checkpoint()
    )
    exposed_any = per_campaign.select("device_id").distinct()
    labelled = features.join(exposed_any.withColumn("exposed", F.lit(1)), "device_id", "left").withColumn(
        "exposed", F.coalesce("exposed", F.lit(0))
    )
    conv = converters.select("device_id").distinct().withColumn("converted", F.lit(1))
    scored = fit_and_score(labelled, "exposed").join(conv, "device_id", "left").select(
        "device_id", "score", F.coalesce("converted", F.lit(0)).alias("converted")
    ).checkpoint()
    cuts = sorted(set(scored.approxQuantile("score", [i / strata for i in range(1, strata)], 0.001)))
    below = F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c < F.col("score"))
    scored = scored.select("device_id", F.size(below).alias("stratum"), "converted")
    exposed = per_campaign.join(scored, "device_id")
    exp_strata = exposed.groupBy("campaign_id", "stratum").agg(
        F.count(F.lit(1)).alias("n_exp"), F.sum("converted").alias("conv_exp")
    )
    # Unexposed to a campaign = universe devices of the stratum minus its exposed ones.
    all_strata = scored.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n_all"), F.sum("converted").alias("conv_all")
    )
    j = exp_strata.join(all_strata, "stratum").withColumn(
        "n_unexp", F.col("n_all") - F.col("n_exp")
    ).withColumn("conv_unexp", F.col("conv_all") - F.col("conv_exp")).withColumn(
        "rate_unexp", F.try_divide(F.col("conv_unexp").cast("double"), F.col("n_unexp").cast("double"))
    )
    agg = j.groupBy("campaign_id").agg(
        F.sum("n_exp").alias("exposed_devices"),
        F.sum("conv_exp").alias("exposed_converters"),
        F.sum(F.col("n_exp") * F.col("rate_unexp")).alias("expected_converters"),
        F.sum(F.when(F.col("rate_unexp").isNotNull(), F.col("n_exp"))).alias("matched_devices"),
    )
    totals_n = scored.agg(F.count(F.lit(1))).scalar()
    totals_c = scored.agg(F.sum("converted")).scalar()
    out = agg.withColumns({"n_total": totals_n, "c_total": totals_c})
    exposed_rate = F.try_divide(F.col("exposed_converters").cast("double"), F.col("exposed_devices").cast("double"))
    matched_rate = F.try_divide(F.col("expected_converters"), F.col("matched_devices").cast("double"))
    naive_unexp = F.try_divide(
        (F.col("c_total") - F.col("exposed_converters")).cast("double"),
        (F.col("n_total") - F.col("exposed_devices")).cast("double"),
    )
    return out.select(
        "campaign_id",
        F.col("exposed_devices").cast("long"),
        F.col("exposed_converters").cast("long"),
        exposed_rate.alias("exposed_conversion_rate"),
        matched_rate.alias("matched_unexposed_rate"),
        (F.try_divide(exposed_rate, matched_rate) - F.lit(1.0)).alias("adjusted_lift"),
        (F.try_divide(exposed_rate, naive_unexp) - F.lit(1.0)).alias("naive_lift"),
    )
