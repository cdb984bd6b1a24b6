"""Streaming jobs that compare deliveries: copies within a month, damaged lines sent again, waves of late arrivals.

All read line files that arrive in the order of ``received_at``, except for the waves, which take any
order. Progress and state are kept in checkpoints below ``state``; a run takes what has arrived and
stops, and the next goes on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from strata.plans.flight_analysis import FLIGHT_KEY, damaged_lines, moment, readable_key, valid_hhmm
from strata.sources.landing import FLIGHT_FIELDS, FLIGHT_ROW_COLUMNS, FLIGHT_ROW_SCHEMA, flight_rows
from strata.sources.versioned import read_batches
from strata.streaming.flights import _run, read_arriving_lines

#: How long a delivery is remembered.
REMEMBERED_DAYS = 30
#: Files of one moment may come in two batches, so the watermark stays a little behind.
BEHIND = "1 hour"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a file sink wrote, also if it has written nothing yet."""
    return spark.read.schema(schema).parquet(path)


def _sink(rows: DataFrame, state: str, name: str) -> None:
    """Append a stream to the table ``<state>/<name>``, each row exactly once."""
    _run(rows.writeStream.format("parquet").option("path", f"{state}/{name}").option("checkpointLocation", f"{state}/checkpoints/{name}").outputMode("append"))


# ------------------------------------------------------------- copies


def _feed(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Rows of one kind: ``passed`` on, or ``remembered`` copies with the time of their last delivery."""
    return read_batches(spark, path, StructType([*FLIGHT_ROW_SCHEMA, StructField("copy", BinaryType()), StructField("kind", StringType())])).where(F.col("kind") == kind)


def _pass_on(lines: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch's flight rows to the table at ``path``, but for copies, and bring its remembered deliveries up to date.

    These lie in two partitions that take turns: a batch reads what the one before it left and replaces the older one, so that it
    can be repeated and nothing outlives its 30 days by more than a batch.
    """
    span = F.make_dt_interval(days=F.lit(REMEMBERED_DAYS))
    newest = lines.agg(F.max("received_at")).first()[0]
    rows = flight_rows(lines).withColumn("copy", F.unhex(F.md5(F.to_json(F.struct(*FLIGHT_FIELDS)))))
    known = _feed(lines.sparkSession, path, "remembered").where(F.col("batch") == (batch_id + 1) % 2).select("copy", "received_at")
    both = rows.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    order = Window.partitionBy("copy").orderBy("_new", "received_at", "drop_file", "line_no")
    before = F.lag("received_at").over(order)
    latest = F.max("received_at").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = both.select("*", before.alias("_before"), latest.alias("_latest"), F.lead("_new").over(order).isNull().alias("_last"))
    passed = F.col("_new") & (F.col("_before").isNull() | (F.col("received_at") > F.col("_before") + span))
    remembered = F.col("_last") & (F.col("_latest") >= F.lit(str(newest)).cast("timestamp_ntz") - span if newest else F.lit(True))
    kinds = F.array_compact(F.array(F.when(passed, "passed"), F.when(remembered, "remembered")))
    found = marked.withColumn("kind", F.explode(kinds))
    out = F.col("kind") == "passed"
    columns = [F.when(out, F.col(c)).otherwise(F.col("_latest") if c == "received_at" else None).alias(c) for c in FLIGHT_ROW_COLUMNS]
    batch = F.when(out, F.lit(batch_id)).otherwise(F.lit(batch_id % 2)).cast("bigint")
    found = found.select(*columns, F.when(~out, F.col("copy")).alias("copy"), "kind", batch.alias("batch"))
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kind", "batch").parquet(path)


def stream_without_copies(spark: SparkSession, landing: str, state: str, files_per_trigger: int = 100) -> DataFrame:
    """Pass flight rows on, without those that copy a row delivered at most 30 days before.

    Rows are copies if all their parsed fields are equal, nulls too. A dropped copy counts as a delivery, so a row that is
    sent again every week passes once. For every distinct row, only a digest and the time of its last copy are kept, until 30
    days have gone by. They are a table that each batch is compared with, so neither a large batch nor many
    remembered rows need to fit in memory. Returns the rows passed on so far.
    """
    path = f"{state}/feed"
    lines = read_arriving_lines(spark, landing, files_per_trigger)
    _run(lines.writeStream.foreachBatch(lambda batch, batch_id: _pass_on(batch, path, batch_id)).option("checkpointLocation", f"{state}/checkpoints/feed"))
    return _feed(spark, path, "passed").select(*FLIGHT_ROW_COLUMNS)


# ------------------------------------------------------------- damaged lines

_KEY_TYPES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHT_ROW_SCHEMA if f.name in FLIGHT_KEY)
DAMAGED_SCHEMA = f"drop_file string, line_no int, received_at timestamp_ntz, {_KEY_TYPES}"
MATCH_SCHEMA = "drop_file string, line_no int, again_at timestamp_ntz, again_file string, again_line int, record_id bigint"


def stream_redeliveries(spark: SparkSession, landing: str, state: str, files_per_trigger: int = 100) -> DataFrame:
    """Damaged flight lines, each with its first readable delivery in the 30 days after it.

    A damaged line is no flight row although its first six fields can be read; its redelivery has the same six. The
    lines are joined to later flight rows within 30 days, and both sides are forgotten when no match can follow.
    Returns all damaged lines so far: ``drop_file, line_no, received_at, redelivered_at, record_id``, the last two null while
    nothing has come.
    """
    damaged = damaged_lines(read_arriving_lines(spark, landing, files_per_trigger)).where(readable_key()).select("drop_file", "line_no", "received_at", *FLIGHT_KEY)
    _sink(damaged, state, "damaged")
    time = F.col("received_at").cast("timestamp")
    lines = damaged.select("drop_file", "line_no", *(F.col(c).alias(f"_{c}") for c in FLIGHT_KEY), time.alias("_damaged_at")).withWatermark("_damaged_at", BEHIND)
    rows = flight_rows(read_arriving_lines(spark, landing, files_per_trigger))
    rows = rows.select(F.col("received_at").alias("again_at"), F.col("drop_file").alias("again_file"), F.col("line_no").alias("again_line"), "record_id", *FLIGHT_KEY, time.alias("_again_at")).withWatermark("_again_at", BEHIND)
    same = F.expr(f"_again_at > _damaged_at AND _again_at <= _damaged_at + INTERVAL {REMEMBERED_DAYS * 24} HOURS")
    for c in FLIGHT_KEY:
        same = same & (F.col(c) == F.col(f"_{c}"))
    _sink(lines.join(rows, same).select("drop_file", "line_no", "again_at", "again_file", "again_line", "record_id"), state, "matches")
    first = F.min(F.struct("again_at", "again_file", "again_line", "record_id")).alias("_first")
    matches = _stored(spark, f"{state}/matches", MATCH_SCHEMA).groupBy("drop_file", "line_no").agg(first)
    found = _stored(spark, f"{state}/damaged", DAMAGED_SCHEMA).join(matches, ["drop_file", "line_no"], "left")
    return found.select("drop_file", "line_no", "received_at", F.col("_first.again_at").alias("redelivered_at"), "_first.record_id")


# ------------------------------------------------------------- waves

ARRIVAL_SCHEMA = "airport string, arrived_at timestamp_ntz, record_id bigint, delay bigint"


def late_landings(rows: DataFrame) -> DataFrame:
    """When and where late flights landed, from flight rows with valid times."""
    late = rows.where((F.col("delay") > 0) & valid_hhmm(F.col("departure_time")) & valid_hhmm(F.col("arrival_time")))
    day = F.date_add("flight_date", (F.col("arrival_time") < F.col("departure_time")).cast("int"))
    return late.select("airport", moment(day, F.col("arrival_time")).alias("arrived_at"), "record_id", "delay")


def waves_of(landings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Waves of late landings: at each airport, series in which none is over ``gap_minutes`` after the one before.

    ``airport, started_at, ended_at, flights, worst_delay``. Landings are first reduced to one row per airport and
    minute, so that the sort along time holds at most the minutes of an airport, however many flights it has.
    """
    minutes = landings.groupBy("airport", "arrived_at").agg(F.max("delay").alias("delay"), F.collect_set("record_id").alias("ids"))
    order = Window.partitionBy("airport").orderBy("arrived_at")
    before = F.lag("arrived_at").over(order)
    starts: Column = before.isNull() | (F.col("arrived_at") > before + F.make_dt_interval(mins=F.lit(gap_minutes)))
    marked = minutes.withColumn("_start", F.when(starts, F.col("arrived_at")))
    waves = marked.withColumn("started_at", F.last("_start", ignorenulls=True).over(order))
    flights = waves.select("airport", "started_at", F.explode("ids").alias("id")).groupBy("airport", "started_at").agg(F.count_distinct("id").alias("flights"))
    ends = waves.groupBy("airport", "started_at").agg(F.max("arrived_at").alias("ended_at"), F.max("delay").alias("worst_delay"))
    return ends.join(flights, ["airport", "started_at"]).select("airport", "started_at", "ended_at", "flights", "worst_delay")


def stream_waves(spark: SparkSession, landing: str, state: str, files_per_trigger: int = 100) -> DataFrame:
    """Waves of late arrivals over files that arrive in any order.

    The stream adds late landings to a stored table and keeps no state of its own. A row that comes months late may extend a wave
    or join two, so waves are read from that table. Copies change nothing.
    """
    _sink(late_landings(flight_rows(read_arriving_lines(spark, landing, files_per_trigger))), state, "landings")
    return waves_of(_stored(spark, f"{state}/landings", ARRIVAL_SCHEMA))
