"""Session-level helpers: the shared folder that jobs write to, and UTC time.

Jobs write result tables and streaming progress under the folder that the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by every
executor, so a table written there survives the loss of any executor and
cuts the lineage of whatever reads it back.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Also registers it as the RDD checkpoint folder so ``DataFrame.checkpoint``
    writes there.  Raises when the session names none: a machine-local folder
    would not be visible to the other executors.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not path and current:
        path = current
    if not path:
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder that every executor can reach"
        )
    if not current:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Location of the named result table under ``root`` or the shared folder."""
    base = root.rstrip("/") if root else f"{shared_dir(spark)}/tables"
    return f"{base}/{name}"


def source_table_path(
    spark: SparkSession, name: str, base_dir: str, root: str | None = None, parameters: tuple = ()
) -> str:
    """Location of a job's table for one input folder and one set of parameters.

    Runs over other folders or with other parameters have their own tables,
    so none replaces or mixes with the result of another.
    """
    of = "\0".join([base_dir.rstrip("/"), *map(str, parameters)])
    return f"{table_path(spark, name, root)}/source={hashlib.sha1(of.encode('utf-8')).hexdigest()[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused location under the shared folder for one run."""
    return f"{shared_dir(spark)}/scratch/{name}-{uuid.uuid4().hex}"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all event times are UTC wall times."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
