"""The table of published campaign days is the same however its landing dates were loaded."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adscope.functions.columns import day_of
from adscope.operators import delivery as D
from adscope.plans import ingest, restatements
from adscope.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows


def test_landing_dates_can_be_loaded_one_by_one_and_again(spark, base_dir):
    day = day_of("partition_ts")
    deliveries = read_table(spark, base_dir, "ad_deliveries").filter(day.between("2025-06-10", "2025-06-13")).cache()
    dates = sorted(r[0] for r in deliveries.select(day).distinct().collect())
    whole = spark_rows(restatements.load_landing_dates(deliveries, tempfile.mkdtemp(prefix="adscope-states-")))
    path = tempfile.mkdtemp(prefix="adscope-states-")
    for load in ([dates[0]], [dates[2]], [dates[1]], [dates[0]], dates):
        table = restatements.load_landing_dates(deliveries, path, load)
        assert {r[0] for r in table.select("landed").distinct().collect()} <= set(dates)
    assert_same_rows(spark_rows(table), whole)
    last = table.groupBy("campaign_id", "day").agg(F.max("impressions").alias("impressions"), F.max("reach").alias("reach"))
    assert_same_rows(spark_rows(last), spark_rows(D.daily_reach_frequency(deliveries).select(*last.columns)))


def test_each_day_of_an_ingest_is_one_file(spark, base_dir):
    root = tempfile.mkdtemp(prefix="adscope-ingest-")
    result = ingest.ingest_delivery_rows(read_table(spark, base_dir, "ad_deliveries"), root)
    files = [os.path.dirname(f) for f in result.target.inputFiles()]
    assert len(files) == len(set(files)) > 20
