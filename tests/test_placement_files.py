"""Placement files load whole or not at all; all names and lines here are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from adscope.operators.placements import placement_delivery
from adscope.plans import placements
from adscope.sources.placement_files import load_placement_files
from adscope.sources.schemas import AD_DELIVERIES, PLACEMENT_MAPPING
from tests.conftest import assert_same_rows, spark_rows

GOOD = '7,"Harbor, ""Lumen"" ",2025-06-01 00:00:00,,Épée,10, flight ,20,"",+30'
VALUES = (7, 'Harbor, "Lumen" ', dt.datetime(2025, 6, 1), None, "Épée", 10, " flight ", 20, None, 30)
BAD = {
    "missing field": "7,a,,,b,10,c,20,d",
    "extra field": GOOD + ",",
    "empty line": "",
    "open quote": '7,"a,,,b,10,c,20,d,30',
    "text as id": GOOD.replace("10", "x10"),
    "id beyond 64 bits": GOOD.replace("10", "9223372036854775808"),
    "decimal id": GOOD.replace("10", "10.0"),
    "impossible date": GOOD.replace("06-01", "02-30"),
    "date without time": GOOD.replace(" 00:00:00", ""),
    "long name": GOOD.replace("Épée", "é" * 557),
}


@pytest.mark.parametrize("kind", BAD)
def test_one_bad_line_rejects_its_own_file_only(spark, kind):
    lines = [("good.csv", GOOD), ("good.csv", GOOD), ("bad.csv", GOOD), ("bad.csv", BAD[kind]), ("long.csv", GOOD.replace("Épée", "é" * 556))]
    rows, rejected = load_placement_files(spark.createDataFrame(lines, "file_name string, line string"))
    assert sorted(r.file_name for r in rows.collect()) == ["good.csv", "good.csv", "long.csv"]
    assert {tuple(r)[1:] for r in rows.filter("file_name = 'good.csv'").collect()} == {VALUES}
    assert [(r.file_name, r.bad_lines, bool(r.reason)) for r in rejected.collect()] == [("bad.csv", 1, True)]


def test_files_of_a_folder_load_like_their_stored_lines(spark, base_dir):
    folder = tempfile.mkdtemp(prefix="adscope-placements-")
    files: dict[str, list[str]] = {}
    table = spark.read.parquet(os.path.join(base_dir, "placement_mapping.parquet")).distinct()
    for r in table.collect():
        files.setdefault(r.file_name, []).append(r.line)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    root = tempfile.mkdtemp(prefix="adscope-tables-")
    loaded, rejected = placements.placement_files(spark, base_dir, path=folder, root=root)
    stored, _ = placements.placement_files(spark, base_dir, root=root)
    assert loaded.count() > 0
    assert_same_rows(spark_rows(loaded), spark_rows(stored))
    assert {r.file_name for r in loaded.collect()} | {r.file_name for r in rejected.collect()} == set(files)


def test_line_items_count_each_delivery_once(spark):
    def line(item, campaign, flight=20, creative=30):
        return (7, item, None, None, None, campaign, None, flight, None, creative)

    mapping = [line("a", 10), line("a", 10), line("a", 11), line("b", 10), line(None, 11), line("c", 99), line("d", None)]
    at = dt.datetime(2025, 6, 1, 23)
    names = [f.name for f in AD_DELIVERIES.fields]

    def delivery(i, campaign, device, days=0, kind=1):
        row = {"delivery_id": i, "type": kind, "campaign_id": campaign, "flight_id": 20, "creative_id": 30,
               "device_ids": [device], "event_ts": at + dt.timedelta(days=days)}
        return tuple(row.get(n) for n in names)

    shown = [delivery(1, 10, "x"), delivery(1, 10, "x"), delivery(2, 10, "y", 2), delivery(3, 11, "x", 1), delivery(4, 11, None), delivery(5, 10, "z", 5, 2)]
    report = placement_delivery(spark.createDataFrame(mapping, PLACEMENT_MAPPING), spark.createDataFrame(shown, AD_DELIVERIES))
    d = [at.date() + dt.timedelta(days=n) for n in range(3)]
    assert {r.line_item_name: tuple(r)[2:] for r in report.collect()} == {
        "a": (2, 4, 2, d[0], d[2]), "b": (1, 2, 2, d[0], d[2]), None: (1, 2, 1, d[0], d[1]),
        "c": (1, 0, 0, None, None), "d": (0, 0, 0, None, None),
    }


NAMES = {
    "quotes in quotes": ['Spring, ""big"" sale', "Summer", ""],
    "stray quotes": ["Spring", "Summer", ""],
    "line break": ["Spring\nsale", "Summer", 'a\n\nb""c'],
}
