"""Versioned tables: each write is a complete new version in its own folder.

A writer (a job run, or a streaming micro-batch that may be replayed with the
same id) writes version ``n`` into ``<path>/batch=<n>`` (a retry overwrites
it) and then records ``n`` in ``<path>/_versions``. Readers take the highest
recorded version, so a half-written version is never read, and a job never
overwrites the table it is reading.

A large keyed table is better kept as one Parquet table partitioned by batch
(:func:`write_batch`, :func:`read_batches`): each write stores only its own rows, and
readers take the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException


def latest_version(spark: SparkSession, path: str) -> int | None:
    try:
        value = spark.read.schema("batch bigint").parquet(f"{path}/_versions").agg(F.max("batch")).first()[0]
    except AnalysisException:
        return None
    return None if value is None else int(value)


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest committed version, or an empty table of ``schema``."""
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={version}")


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` and record it."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("append").parquet(f"{path}/_versions")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the partition ``batch_id`` of the table at ``path``; a retry replaces that partition alone."""
    rows = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All rows of a table written by :func:`write_batch`, with their ``batch``; none before the first write."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    whole = StructType([*fields, StructField("batch", LongType())])
    try:
        return spark.read.schema(whole).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], whole)


def last_batch(batches: DataFrame) -> int:
    """The highest ``batch``, 0 if there is none."""
    return int(batches.agg(F.max("batch")).first()[0] or 0)
