"""Every job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from adscope.plans.catalog import REFERENCE_SQL, reports
from tests.conftest import assert_same_rows, duck, duck_rows, sf_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, folder):
    base_dir = sf_dir(folder)
    df = reports()[name](spark, base_dir)
    con = duck(base_dir)
    cols = df.columns
    sql = f"SELECT {', '.join(cols)} FROM ({REFERENCE_SQL[name]})"
    assert_same_rows(spark_rows(df), duck_rows(con, sql))
