"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from adscope.__main__ import _value, main
from adscope.plans.delivery import frequency_cap_report
from tests.conftest import assert_same_rows, spark_rows


def test_values_are_typed():
    assert _value("3") == 3 and _value("0.5") == 0.5
    assert _value("86,88") == ("86", "88") and _value("US") == "US"


def test_runs_a_job_with_parameters(spark, base_dir, capsys):
    assert main(["--list"]) == 0
    assert "frequency_cap_report" in capsys.readouterr().out.split()
    out = tempfile.mkdtemp(prefix="adscope-cli-") + "/result"
    assert main(["frequency_cap_report", base_dir, out, "--param", "cap=2"]) == 0
    written = spark.read.parquet(out)
    expected = frequency_cap_report(spark, base_dir, cap=2)
    assert_same_rows(spark_rows(written.select(*expected.columns)), spark_rows(expected))
