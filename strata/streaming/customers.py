"""Streaming customer ingest into the current customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.customers import read_current_customers, store_customer_changes
from strata.sources.landing import parse_customer_lines
from strata.streaming.flights import _run, read_arriving_lines


def stream_customers(spark: SparkSession, landing: str, state: str, files_per_trigger: int = 100) -> DataFrame:
    """Upsert arriving customer files into the current customer table.

    Lines are parsed as in the batch ingest; malformed lines go to a
    quarantine file sink. Each micro-batch stores the customers it inserts or
    updates as changes of the table in ``<state>/current`` under its batch id (a replay
    overwrites them), so the stream itself holds no state, however many customers there
    are. The table equals the batch upsert whatever the batching. Returns it.
    """
    parsed = parse_customer_lines(read_arriving_lines(spark, landing, files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store_customer_changes(batch, f"{state}/current", batch_id)

    _run(
        parsed.where(F.col("kind") == "row").writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{state}/checkpoints/current")
    )
    quarantine = parsed.where(F.col("kind") == "quarantine").select("drop_file", "line_no", "line")
    _run(
        quarantine.writeStream.format("parquet")
        .option("path", f"{state}/quarantine")
        .option("checkpointLocation", f"{state}/checkpoints/quarantine")
        .outputMode("append")
    )
    return read_current_customers(spark, f"{state}/current")
