"""Session-level helpers: reading the landing tables and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a ``_strata_work`` folder under the session's
    warehouse serves a local session; on a cluster, where that may be a folder
    of one machine, a ValueError asks for the setting.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_strata_work"
    return path.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    """A catalog table name unique to this call, for runs that must not collide."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Store ``df`` as a Parquet table in the shared folder and continue from it.

    Cuts the lineage in one job (a reliable ``checkpoint()`` computes its
    input twice: once for the action, once to write), and the stored files
    survive the loss of any executor.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
