"""Propensity models on devices they never saw, and the lift adjusted by them."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from adscope.operators import propensity as P
from adscope.operators.lift import EXPOSURE_COLUMNS
from adscope.operators.propensity import propensity_model
from adscope.plans.propensity import conversion_training_data


def test_conversion_propensity_held_out_auc(spark, base_dir):
    data = conversion_training_data(spark, base_dir).withColumn(
        "converted", F.col("converted").cast("double")
    )
    held_out = F.pmod(F.xxhash64("device_id"), F.lit(4)) == 0
    train, test = data.filter(~held_out), data.filter(held_out)
    assert test.count() > 50 and test.filter("converted = 1").count() > 5
    model = propensity_model("converted").fit(train)
    auc = BinaryClassificationEvaluator(labelCol="converted", metricName="areaUnderROC").evaluate(
        model.transform(test)
    )
    assert auc > 0.55


def test_adjusted_lift_removes_what_viewing_explains(spark):
    # Made-up devices: heavy viewers are exposed and convert more often, but exposure itself changes nothing.
    def chance(salt):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1000)) / 1000

    heavy = F.col("id") % 2
    devices = spark.range(20_000).select(
        F.col("id").cast("string").alias("device_id"), heavy.alias("heavy"),
        (chance(1) < 0.2 + 0.6 * heavy).alias("exposed"), (chance(2) < 0.1 + 0.4 * heavy).alias("converted"),
    )
    features = devices.select("device_id", *[F.col("heavy").cast("double").alias(c) for c in P.FEATURES])
    blank = {c: F.lit(None).cast("string") for c in EXPOSURE_COLUMNS if c not in ("device_id", "campaign_id")}
    impressions = devices.filter("exposed").withColumns({"campaign_id": F.lit(1), **blank})
    row = P.propensity_adjusted_lift(features, impressions, devices, devices.filter("converted")).first()
    assert row.exposed_devices == devices.filter("exposed").count()
    assert row.naive_lift > 0.8 and abs(row.adjusted_lift) < 0.1
