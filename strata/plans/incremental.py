"""Restartable loads of newly delivered files over the landing tables.

A run applies all files that are not applied yet, in one batch, or in batches of
a given number of files in ``received_at, drop_file`` order. Every output is a Parquet
table partitioned by batch, and the list of applied files is one of them. Batch ``n`` writes its
partition of each, the list of its files last, which makes the batch count. So a
stop at any point followed by a restart applies every file exactly once: outputs of a
batch without a file list are never read and replaced by the retry.

A batch stores only what its own files say. Readers add the batches up: counts are
summed, keyed rows reduced to the latest (or earliest) per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregates import dedup_by_key
from strata.plans.customers import REFINED_SCHEMA, valid_zip_triples
from strata.plans.flights import delay_report_of, flights_latest_of
from strata.session import materialize, new_work_path, read_table
from strata.sources.landing import DELIVERY_ORDER, TRIPLE_FIELDS, flight_rows, parse_trusted_lines
from strata.sources.versioned import last_batch, read_batches, write_batch

#: A longer list of a batch's files is joined by a shuffle.
MAX_BROADCAST_FILES, MAX_BROADCAST_BYTES = 200_000, 32 << 20
LEDGER_SCHEMA = "drop_file string, first_at timestamp_ntz, received_at timestamp_ntz"


def read_ledger(spark: SparkSession, state_root: str) -> DataFrame:
    """Files applied so far, with their ``batch`` (none before the first)."""
    return read_batches(spark, f"{state_root}/files", LEDGER_SCHEMA)


def read_state(spark: SparkSession, state_root: str, name: str, schema: str) -> DataFrame:
    """Rows of the output ``name`` that finished batches stored."""
    stored = read_batches(spark, f"{state_root}/{name}", schema)
    return stored.where(F.col("batch") <= last_batch(read_ledger(spark, state_root))).drop("batch")


def delivered_files(lines: DataFrame) -> DataFrame:
    """Every file of ``lines`` with its earliest and latest delivery time (``first_at``, ``received_at``)."""
    return lines.groupBy("drop_file").agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("received_at"))


def next_files(files: DataFrame, ledger: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """Files that are not in ``ledger``: all, or the ``files_per_batch`` that were delivered first."""
    pending = files.join(ledger.select("drop_file"), "drop_file", "left_anti")
    return pending if files_per_batch is None else pending.orderBy("received_at", "drop_file").limit(files_per_batch)


def run_batches(
    spark: SparkSession,
    lines: DataFrame,
    state_root: str,
    apply_batch: Callable[[int, DataFrame], None],
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> int:
    """Apply the files of ``lines`` that are not applied yet; returns the number of batches.

    ``apply_batch(n, batch_lines)`` writes every output of batch ``n``; the list of its
    files follows. By default the whole backlog is one batch, so the table is
    scanned once however many files wait. The range of delivery times of a batch lets the scan skip
    the rest of the table. ``max_batches`` stops early, as a stop between runs would.
    """
    files = materialize(delivered_files(lines), "delivered-files")
    done, batch = 0, last_batch(read_ledger(spark, state_root)) + 1
    while max_batches is None or done < max_batches:
        chosen = materialize(next_files(files, read_ledger(spark, state_root), files_per_batch), "next-files")
        first, last, count, size = chosen.agg(
            F.min("first_at").cast("string"), F.max("received_at").cast("string"), F.count(F.lit(1)), F.sum(F.octet_length("drop_file"))
        ).first()
        if not count:
            break
        names = chosen.select("drop_file")
        if count <= MAX_BROADCAST_FILES and (size or 0) <= MAX_BROADCAST_BYTES:
            names = F.broadcast(names)
        within = F.col("received_at").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
        apply_batch(batch, lines.where(within).join(names, "drop_file", "left_semi"))
        write_batch(chosen, f"{state_root}/files", batch)
        done, batch = done + 1, batch + 1
    return done


# --------------------------------------------------------- delay report

REPORT_SCHEMA = "airport string, delay_count bigint, delay_total bigint"


def update_delay_report(
    spark: SparkSession, source: str, state_root: str, files_per_batch: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Add each new file's positive-delay counts to the delay report; returns the report over all finished batches."""
    lines = read_table(spark, source, "flight_lines")

    def apply(batch: int, batch_lines: DataFrame) -> None:
        write_batch(delay_report_of(flight_rows(batch_lines)), f"{state_root}/report", batch)

    run_batches(spark, lines, state_root, apply, files_per_batch, max_batches)
    return read_report(spark, state_root)


def read_report(spark: SparkSession, state_root: str) -> DataFrame:
    """The delay report over all finished batches."""
    return read_state(spark, state_root, "report", REPORT_SCHEMA).groupBy("airport").agg(
        F.sum("delay_count").cast("bigint").alias("delay_count"), F.sum("delay_total").cast("bigint").alias("delay_total")
    )


def delay_report_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Delay report kept current file by file, with a stop after two batches of 100 files and a restart for the rest."""
    state = new_work_path(spark, "delay_report_incremental")
    update_delay_report(spark, root, state, files_per_batch=100, max_batches=2)
    return update_delay_report(spark, root, state)


# ------------------------------------------------------------- flights

FLIGHTS_SCHEMA = (
    "drop_file string, line_no int, received_at timestamp_ntz, flight_date date, airline_id bigint, "
    "flight_number bigint, origin string, airport string, departure_time int, departure_delay bigint, "
    "arrival_time int, delay bigint, air_time bigint, distance bigint, record_id bigint"
)


def upsert_flights(
    spark: SparkSession, source: str, state_root: str, files_per_batch: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Merge each new file's flight rows into a table keyed by record_id, later deliveries winning.

    Each batch stores its own latest row per record, and the table is the latest of
    those (a ``max_by`` over the delivery order), so re-applying a file changes nothing.
    """
    lines = read_table(spark, source, "flight_lines")

    def apply(batch: int, batch_lines: DataFrame) -> None:
        write_batch(flights_latest_of(flight_rows(batch_lines)), f"{state_root}/flights", batch)

    run_batches(spark, lines, state_root, apply, files_per_batch, max_batches)
    return flights_latest_of(read_state(spark, state_root, "flights", FLIGHTS_SCHEMA))


def flights_upsert_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Flights table kept current file by file, with a stop after two batches of 100 files and a restart for the rest."""
    state = new_work_path(spark, "flights_upsert_incremental")
    upsert_flights(spark, root, state, files_per_batch=100, max_batches=2)
    return upsert_flights(spark, root, state)


# ------------------------------------------------------ layered customers

REFINED_STATE_SCHEMA = (
    "customer_id string, customer_unique_id string, zip_code bigint, received_at timestamp_ntz, drop_file string, line_no int"
)


def load_customer_layers(
    spark: SparkSession, source: str, state_root: str, files_per_batch: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """The layered customer load, applied file by file and restartable.

    Each batch writes its data lines to the transient and raw layers, its
    trusted triples and quarantined lines, and its earliest valid triple
    per customer; the refined table keeps, per customer, the earliest over
    all committed batches. Returns the refined rows.
    """
    lines = read_table(spark, source, "customer_lines")

    def store(df: DataFrame, layer: str, batch: int) -> DataFrame:
        write_batch(df, f"{state_root}/{layer}", batch)
        return read_batches(spark, f"{state_root}/{layer}", df.schema).where(F.col("batch") == batch).drop("batch")

    def apply(batch: int, batch_lines: DataFrame) -> None:
        data = batch_lines.where(F.col("line_no") != 1).select("drop_file", "line_no", "received_at", "line")
        raw = store(store(data, "transient", batch), "raw", batch)
        judged = parse_trusted_lines(raw).where(F.col("kind").isin("triple", "quarantine"))
        store(judged.where(F.col("kind") == "quarantine").select("drop_file", "line_no", "line"), "quarantine", batch)
        triples = judged.where(F.col("kind") == "triple").select("drop_file", "line_no", "received_at", *TRIPLE_FIELDS)
        fresh = valid_zip_triples(store(triples, "trusted", batch)).select(
            "customer_id", "customer_unique_id", F.col("zip_value").alias("zip_code"), *DELIVERY_ORDER
        )
        write_batch(_earliest(fresh), f"{state_root}/refined", batch)

    run_batches(spark, lines, state_root, apply, files_per_batch, max_batches)
    refined = _earliest(read_state(spark, state_root, "refined", REFINED_STATE_SCHEMA))
    return refined.select(*[f.name for f in REFINED_SCHEMA.fields])


def _earliest(df: DataFrame) -> DataFrame:
    return dedup_by_key(df, "customer_id", DELIVERY_ORDER)


def customers_layered_resume(spark: SparkSession, root: str) -> DataFrame:
    """Layered customer load run file by file, stopped after two batches and restarted to the end."""
    state = new_work_path(spark, "customers_layered_resume")
    load_customer_layers(spark, root, state, files_per_batch=100, max_batches=2)
    return load_customer_layers(spark, root, state)
