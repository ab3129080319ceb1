"""Pick one revision per key from a table with one row per revision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__revision_rank"


def pick_revision(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under the sort ``order``.

    Rows with null keys form one group.  ``order`` must spell out the null
    placement of every sort column (``F.desc_nulls_first`` and so on) and
    should end with enough tiebreaks to make the choice deterministic.

    Spark plans the ``row_number() = 1`` filter as a group limit on both
    sides of the shuffle, so each map task sends at most one row per key:
    even a key that holds a third of the table costs one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)
