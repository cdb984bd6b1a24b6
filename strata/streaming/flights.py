"""Streaming flight jobs over arriving line files.

Each job reads a folder where delivered files arrive as Parquet files of
``drop_file, line_no, line, received_at`` rows (every file holding whole
delivered files), parses them exactly as the batch jobs do, and keeps its
progress in a checkpoint folder, so a restart neither loses nor repeats a
file. ``availableNow`` processes what has arrived, in ``maxFilesPerTrigger``
steps, and stops; run again later to pick up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.landing import FLIGHT_ROW_COLUMNS, parse_flight_lines
from strata.sources.versioned import read_latest, write_version

LINES_SCHEMA = "drop_file string, line_no int, line string, received_at timestamp_ntz"


def read_arriving_lines(spark: SparkSession, landing: str, files_per_trigger: int = 100) -> DataFrame:
    """Stream of line rows from Parquet files arriving under ``landing`` (oldest first)."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_flight_stream(spark: SparkSession, landing: str, checkpoint: str, out: str, files_per_trigger: int = 100) -> None:
    """Append typed flight rows and quarantined lines to ``out`` as files arrive.

    One streaming query writes both, partitioned by ``kind``, through the
    exactly-once file sink.
    """
    parsed = parse_flight_lines(read_arriving_lines(spark, landing, files_per_trigger))
    kind = F.when(F.col("is_flight"), "flight").otherwise("quarantine")
    staged = parsed.select(
        *FLIGHT_ROW_COLUMNS, F.when(~F.col("is_flight"), F.col("line")).alias("line"), kind.alias("kind")
    )
    _run(
        staged.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("kind")
        .outputMode("append")
    )


def read_ingested_flights(spark: SparkSession, out: str) -> DataFrame:
    stored = spark.read.parquet(out)
    return stored.where(F.col("kind") == "flight").select(*FLIGHT_ROW_COLUMNS)


def read_ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    stored = spark.read.parquet(out)
    return stored.where(F.col("kind") == "quarantine").select("drop_file", "line_no", "line")


REPORT_SCHEMA = "airport string, delay_count bigint, delay_total bigint"


def stream_delay_report(spark: SparkSession, landing: str, state: str, files_per_trigger: int = 100) -> DataFrame:
    """Running delay report per airport over arriving flight files.

    A streaming aggregation keeps one row of state per airport; every
    micro-batch writes the complete report as a new table version, and
    non-flight lines go to a quarantine file sink. Returns the latest report.
    """
    parsed = parse_flight_lines(read_arriving_lines(spark, landing, files_per_trigger))
    report = (
        parsed.where(F.col("is_flight") & (F.col("delay") > 0))
        .groupBy("airport")
        .agg(F.count(F.lit(1)).alias("delay_count"), F.sum("delay").alias("delay_total"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select("airport", "delay_count", "delay_total"), f"{state}/report", batch_id)

    _run(
        report.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state}/checkpoints/report")
    )
    quarantine = parsed.where(~F.col("is_flight")).select("drop_file", "line_no", "line")
    _run(
        quarantine.writeStream.format("parquet")
        .option("path", f"{state}/quarantine")
        .option("checkpointLocation", f"{state}/checkpoints/quarantine")
        .outputMode("append")
    )
    return read_latest(spark, f"{state}/report", REPORT_SCHEMA)


DAILY_SCHEMA = "event_time timestamp, flight_date date, airport string, delay_count bigint, delay_total bigint"


def stream_daily_delays(
    spark: SparkSession, landing: str, state: str, lateness_days: int = 3, files_per_trigger: int = 100
) -> DataFrame:
    """Daily positive-delay count and total per airport by flight date, late rows left out.

    A flight row counts when it was received before midnight starting
    ``flight_date + lateness_days``; later rows are late, left out, and
    appended to ``<state>/late`` (see :func:`late_counts`). The event time is
    the flight date, or the delivery date if that is earlier, so a flight
    dated ahead never moves the watermark past rows still on time. With a watermark
    of the same lateness, the state of a day is dropped, and the day final, once
    files received past its deadline have been read. Each micro-batch publishes the days it updated under its
    batch id; the result adds up the latest updates per event time, day and airport. Files
    must arrive in delivery order.
    """
    rows = parse_flight_lines(read_arriving_lines(spark, landing, files_per_trigger)).where("is_flight")
    deadline = F.to_timestamp(F.date_add(F.col("flight_date"), lateness_days)).cast("timestamp_ntz")
    rows = rows.withColumn("_on_time", F.col("received_at") < deadline)
    counted = (
        rows.where(F.col("_on_time") & (F.col("delay") > 0))
        .withColumn("event_time", F.to_timestamp(F.least("flight_date", F.to_date("received_at"))))
        .withWatermark("event_time", f"{lateness_days} days")
        .groupBy("event_time", "flight_date", "airport")
        .agg(F.count(F.lit(1)).alias("delay_count"), F.sum("delay").alias("delay_total"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("event_time", "flight_date", "airport", "delay_count", "delay_total")
        updates.write.mode("overwrite").parquet(f"{state}/daily/batch={batch_id}")

    _run(
        counted.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state}/checkpoints/daily")
    )
    late = rows.where(~F.col("_on_time")).select("flight_date", "drop_file", "line_no")
    _run(
        late.writeStream.format("parquet")
        .option("path", f"{state}/late")
        .option("checkpointLocation", f"{state}/checkpoints/late")
        .outputMode("append")
    )
    return daily_delays(spark, state)


def daily_delays(spark: SparkSession, state: str) -> DataFrame:
    """The daily totals as published so far: for each day and airport, the sum of its latest updates by event time."""
    updates = spark.read.schema(DAILY_SCHEMA + ", batch bigint").parquet(f"{state}/daily")
    latest = F.max_by(F.struct("delay_count", "delay_total"), "batch")
    parts = updates.groupBy("event_time", "flight_date", "airport").agg(latest.alias("_r"))
    return parts.groupBy("flight_date", "airport").agg(
        F.sum("_r.delay_count").alias("delay_count"), F.sum("_r.delay_total").alias("delay_total")
    )


def late_counts(spark: SparkSession, state: str) -> DataFrame:
    """Late flight rows per flight date from the side output of :func:`stream_daily_delays`."""
    late = spark.read.schema("flight_date date, drop_file string, line_no int").parquet(f"{state}/late")
    return late.groupBy("flight_date").agg(F.count(F.lit(1)).alias("late_rows"))
