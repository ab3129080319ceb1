"""Clients' placement CSV files, each loaded whole or not at all.

Every line of a file is one record without a header, so Spark can share out
even a single large file by lines.  All fields are read as text first and then
checked, which gives a reason for each bad line instead of a null or a failed
job.  One bad line rejects its own file and no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adscope.sources.schemas import PLACEMENT_MAPPING, PLACEMENT_TEXT_LIMIT

_CORRUPT = "__corrupt"
_CSV = {
    "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
}
# What a field must look like before it is cast.
_PATTERNS = {T.LongType: r"^[+-]?[0-9]+\z", T.TimestampNTZType: r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"}


def read_placement_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line)`` of the CSV files in the folder, or of the one file, at ``path``."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def _typed(field: T.StructField) -> tuple[Column, Column]:
    """A field's value, and what is wrong with its text, or null."""
    text = F.col(f"fields.{field.name}")
    if isinstance(field.dataType, T.StringType):
        return text, F.when(F.length(text) > PLACEMENT_TEXT_LIMIT, f"{field.name} is longer than {PLACEMENT_TEXT_LIMIT} characters")
    value = F.when(text.rlike(_PATTERNS[type(field.dataType)]), text.try_cast(field.dataType))
    return value, F.when(text.isNotNull() & value.isNull(), f"{field.name} is no {field.dataType.simpleString()}")


def parse_placement_lines(lines: DataFrame) -> DataFrame:
    """Each of ``lines(file_name, line)`` as its ten typed fields, with a ``reason`` if it is bad."""
    schema = ", ".join(f"{f.name} string" for f in PLACEMENT_MAPPING) + f", {_CORRUPT} string"
    parsed = lines.select("file_name", "line", F.from_csv("line", schema, _CSV).alias("fields"))
    typed = {f.name: _typed(f) for f in PLACEMENT_MAPPING}
    uneven = F.coalesce(F.col("line"), F.lit("")) == ""
    reason = F.when(uneven | F.col(f"fields.{_CORRUPT}").isNotNull(), f"not {len(typed)} fields")
    return parsed.select(
        "file_name", *[value.alias(name) for name, (value, _) in typed.items()],
        F.coalesce(reason, *[wrong for _, wrong in typed.values()]).alias("reason"),
    )


def load_placement_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of all files without a bad line, and the rejected files.

    The latter are ``(file_name, bad_lines, reason)``, with the reason that
    comes first in the alphabet where a file has several.
    """
    parsed = parse_placement_lines(lines)
    rejected = parsed.filter(F.col("reason").isNotNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("bad_lines"), F.min("reason").alias("reason")
    )
    return parsed.drop("reason").join(rejected.select("file_name"), "file_name", "left_anti"), rejected
