"""Single-operator jobs: each applies one building block to the landing tables.

They show each operator of the package on real input, at the scale of that
input, and give each its own entry for checking. The multi-step jobs live in
:mod:`strata.plans.flights`, :mod:`strata.plans.customers` and
:mod:`strata.plans.roster`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.records import concat_arrays, change_flags, first_element, flatten_struct
from strata.functions.text import cast_strict, fill_null_marker, is_digits, split_fields, strip_quotes, strip_trailing_cr
from strata.operators.aggregates import all_digits, count_per_key, dedup_by_key, distinct_rows, index_by_key, sum_per_key
from strata.operators.changes import CHANGE_KINDS, classify_changes, upsert_by_key
from strata.operators.combine import cogroup, union_all
from strata.operators.filters import filter_positive, filter_valid_int, filter_well_formed
from strata.operators.projections import drop_key, drop_positions, key_by, key_value_pairs, name_fields, select_positions
from strata.operators.udfs import filter_rows, flat_map_rows, map_rows, map_with_setup
from strata.plans.customers import current_customers_of, load_customer_lines, load_dump_lines
from strata.plans.flights import delay_report_nested_of, load_flight_lines, load_flights
from strata.plans.roster import DEFAULT_CURRENT, DEFAULT_INCOMING, ROSTER_COLUMNS, change_counts_by_month, load_staff
from strata.session import new_work_path
from strata.sources.landing import (
    DELIVERY_ORDER,
    FLIGHT_SCHEMA,
    TRIPLE_FIELDS,
    customer_rows,
    dump_triples,
    trusted_triples,
)
from strata.sources.files import from_values
from strata.sources.sinks import format_records, persist_layer, write_text


def _fields(spark: SparkSession, root: str) -> DataFrame:
    lines = load_flight_lines(spark, root)
    return lines.select("drop_file", "line_no", split_fields(strip_trailing_cr(F.col("line"))).alias("fields"))


def _snapshot(spark: SparkSession, root: str, date: str) -> DataFrame:
    return load_staff(spark, root).where(F.col("snap_date") == F.lit(date).cast("date")).select(*ROSTER_COLUMNS)


# ------------------------------------------------------------- text steps


def split_fields_step(spark: SparkSession, root: str) -> DataFrame:
    """Every flight line split on commas: its field count and fields."""
    return _fields(spark, root).select("drop_file", "line_no", F.size("fields").alias("n_fields"), "fields")


def strip_quotes_step(spark: SparkSession, root: str) -> DataFrame:
    """Customer data lines split on commas with every double quote deleted."""
    lines = load_customer_lines(spark, root).where(F.col("line_no") != 1)
    fields = strip_quotes(split_fields(strip_trailing_cr(F.col("line"))))
    return lines.select("drop_file", "line_no", fields.alias("fields"))


def cast_strict_step(spark: SparkSession, root: str) -> DataFrame:
    """Record ids of well-formed flight lines cast strictly to integers (bad text would fail the job)."""
    fields = filter_well_formed(_fields(spark, root), "fields", 12)
    ids = F.trim(F.get(F.col("fields"), 11))
    fine = fields.where(ids.rlike(r"\A-?[0-9]+\z"))
    return fine.select("drop_file", "line_no", cast_strict(ids, "bigint").alias("record_id"))


def fill_null_marker_step(spark: SparkSession, root: str) -> DataFrame:
    """Current customers with every missing value written as ``NULL``."""
    cur = current_customers_of(customer_rows(load_customer_lines(spark, root)))
    return cur.select("customer_id", *[fill_null_marker(c).alias(c) for c in ["customer_unique_id", "zip_code", "city", "state"]])


def is_digits_step(spark: SparkSession, root: str) -> DataFrame:
    """Trusted triples with a flag: is the zip made of ASCII digits only."""
    triples = trusted_triples(load_customer_lines(spark, root))
    return triples.select("drop_file", "line_no", "zip_code", is_digits("zip_code").alias("all_digits"))


# ------------------------------------------------------- record steps


def flatten_struct_step(spark: SparkSession, root: str) -> DataFrame:
    """The nested delay report flattened to ``airport, delays_delay_count, delays_delay_total``."""
    return flatten_struct(delay_report_nested_of(load_flights(spark, root)))


def first_element_step(spark: SparkSession, root: str) -> DataFrame:
    """The flattened nested report with each one-item list unwrapped: the flat delay report."""
    flat = flatten_struct(delay_report_nested_of(load_flights(spark, root)))
    unwrapped = first_element(flat)
    return unwrapped.select(
        "airport", F.col("delays_delay_count").alias("delay_count"), F.col("delays_delay_total").alias("delay_total")
    )


def concat_arrays_step(spark: SparkSession, root: str) -> DataFrame:
    """Incoming and current roster rows of each key joined in one list."""
    pair = classify_changes(_snapshot(spark, root, DEFAULT_INCOMING), _snapshot(spark, root, DEFAULT_CURRENT), ["emp_id"])
    return concat_arrays(pair, "data1", "data2", "rows").select("emp_id", "rows")


def change_flags_step(spark: SparkSession, root: str) -> DataFrame:
    """Each roster key's change label with one boolean flag per change kind."""
    pair = classify_changes(_snapshot(spark, root, DEFAULT_INCOMING), _snapshot(spark, root, DEFAULT_CURRENT), ["emp_id"])
    return change_flags(pair.select("emp_id", "change"), "change", CHANGE_KINDS)


# ---------------------------------------------------- projection steps


def select_positions_step(spark: SparkSession, root: str) -> DataFrame:
    """Fields 0, 1 and 2 of every flight line."""
    return select_positions(_fields(spark, root), [0, 1, 2], "fields")


def drop_positions_step(spark: SparkSession, root: str) -> DataFrame:
    """Customer data lines of five or more plain fields, as columns, without fields 3 and 4."""
    lines = strip_quotes_step(spark, root).where(F.size("fields") >= 5)
    wide = lines.select(*[F.get(F.col("fields"), i).alias(f"f{i}") for i in range(5)])
    return drop_positions(wide, [3, 4])


def key_value_pairs_step(spark: SparkSession, root: str) -> DataFrame:
    """Flight rows as (destination airport, arrival delay) pairs."""
    return key_value_pairs(load_flights(spark, root), "airport", "delay")


def key_by_step(spark: SparkSession, root: str) -> DataFrame:
    """Trusted triples keyed by customer id, the whole triple as the value."""
    triples = trusted_triples(load_customer_lines(spark, root)).select(*TRIPLE_FIELDS)
    keyed = key_by(triples, "customer_id")
    return keyed.select("key", F.col("value.customer_unique_id").alias("customer_unique_id"), F.col("value.zip_code").alias("zip_code"))


def drop_key_step(spark: SparkSession, root: str) -> DataFrame:
    """Trusted triples keyed by customer id and unkeyed again."""
    triples = trusted_triples(load_customer_lines(spark, root)).select(*TRIPLE_FIELDS)
    return drop_key(key_by(triples, "customer_id"))


def name_fields_step(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed flight lines other than headers as named, typed columns under the declared schema."""
    fields = filter_well_formed(_fields(spark, root), "fields", 12).where(F.get(F.col("fields"), 0) != FLIGHT_SCHEMA.fieldNames()[0])
    return name_fields(fields, "fields", FLIGHT_SCHEMA)


def filter_positive_step(spark: SparkSession, root: str) -> DataFrame:
    """Flight rows with a positive arrival delay."""
    return filter_positive(load_flights(spark, root), "delay")


def filter_valid_int_step(spark: SparkSession, root: str) -> DataFrame:
    """Trusted triples whose zip reads as an integer."""
    return filter_valid_int(trusted_triples(load_customer_lines(spark, root)), "zip_code")


def filter_well_formed_step(spark: SparkSession, root: str) -> DataFrame:
    """Flight lines that split into exactly 12 fields."""
    return filter_well_formed(_fields(spark, root), "fields", 12).select("drop_file", "line_no")


# --------------------------------------------------- aggregation steps


def sum_per_key_step(spark: SparkSession, root: str) -> DataFrame:
    """Total positive delay per airport with the generic keyed sum."""
    return sum_per_key(filter_positive(load_flights(spark, root), "delay"), "airport", "delay", "delay_total")


def count_per_key_step(spark: SparkSession, root: str) -> DataFrame:
    """Flight rows per destination airport."""
    return count_per_key(load_flights(spark, root), "airport", "flights")


def distinct_rows_step(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trusted triples."""
    return distinct_rows(trusted_triples(load_customer_lines(spark, root)).select(*TRIPLE_FIELDS))


def dedup_by_key_step(spark: SparkSession, root: str) -> DataFrame:
    """The earliest trusted triple of each customer id."""
    triples = trusted_triples(load_customer_lines(spark, root))
    return dedup_by_key(triples, "customer_id", DELIVERY_ORDER).select(*TRIPLE_FIELDS)


def all_digits_step(spark: SparkSession, root: str) -> DataFrame:
    """Whether every trusted zip is all digits, with the count of those that are not."""
    return all_digits(trusted_triples(load_customer_lines(spark, root)), "zip_code")


def index_by_key_step(spark: SparkSession, root: str) -> DataFrame:
    """Customer id to its other fields from good dump lines, the last line winning."""
    triples = dump_triples(load_dump_lines(spark, root))
    return index_by_key(triples, "customer_id", ["drop_file", "line_no"]).select(*TRIPLE_FIELDS)


def union_all_step(spark: SparkSession, root: str) -> DataFrame:
    """Customer triples of delivered files and of saved dumps stacked, copies kept."""
    delivered, dumped = trusted_triples(load_customer_lines(spark, root)), dump_triples(load_dump_lines(spark, root))
    return union_all(delivered.select(*TRIPLE_FIELDS), dumped.select(*TRIPLE_FIELDS))


def cogroup_step(spark: SparkSession, root: str) -> DataFrame:
    """Current and incoming roster rows per key with the generic co-group of two tables."""
    grouped = cogroup({"data1": _snapshot(spark, root, DEFAULT_INCOMING), "data2": _snapshot(spark, root, DEFAULT_CURRENT)}, ["emp_id"])
    return grouped.select("emp_id", F.size("data1").alias("incoming_rows"), F.size("data2").alias("current_rows"), "data1", "data2")


def classify_changes_step(spark: SparkSession, root: str) -> DataFrame:
    """Change label per roster key with the generic classifier over two tables."""
    pair = classify_changes(_snapshot(spark, root, DEFAULT_INCOMING), _snapshot(spark, root, DEFAULT_CURRENT), ["emp_id"])
    return pair.select("emp_id", "change")


def upsert_by_key_step(spark: SparkSession, root: str) -> DataFrame:
    """Incoming roster rows replacing the current rows of their keys."""
    return upsert_by_key(_snapshot(spark, root, DEFAULT_CURRENT), _snapshot(spark, root, DEFAULT_INCOMING), ["emp_id"])


# Readable description of each change kind, in the order the kinds are tested.
CHANGE_KIND_DESCRIPTIONS = [
    ("suprime", "unchanged: the same rows on both sides"),
    ("delete", "removed: no incoming rows"),
    ("insert", "added: no current rows"),
    ("update", "changed: rows differ"),
]


def from_values_step(spark: SparkSession, root: str) -> DataFrame:
    """Change counts per snapshot pair with each kind's description from an inline lookup table.

    The four-row lookup is built from inline values and broadcast (its size
    is fixed), so the counts are never shuffled for the join.
    """
    kinds = from_values(spark, CHANGE_KIND_DESCRIPTIONS, "change string, description string")
    counts = change_counts_by_month(spark, root)
    return counts.join(F.broadcast(kinds), "change", "left").select("snap_date", "change", "description", "keys")


# ------------------------------------------------------------ sinks


def format_records_step(spark: SparkSession, root: str) -> DataFrame:
    """Current customers rendered as CSV text lines."""
    cur = current_customers_of(customer_rows(load_customer_lines(spark, root)))
    return format_records(cur.select("customer_id", "customer_unique_id", "zip_code", "city", "state"), "csv")


def write_text_step(spark: SparkSession, root: str) -> DataFrame:
    """The nested delay report written as JSON lines and read back as text."""
    path = new_work_path(spark, "write_text")
    write_text(format_records(delay_report_nested_of(load_flights(spark, root)), "json"), path)
    return spark.read.text(path)


def persist_layer_step(spark: SparkSession, root: str) -> DataFrame:
    """Trusted triples stored as a layer and continued from the stored rows."""
    triples = trusted_triples(load_customer_lines(spark, root))
    return persist_layer(triples, new_work_path(spark, "layer"))


# --------------------------------------------------------- Python steps


def map_rows_step(spark: SparkSession, root: str) -> DataFrame:
    """Delay bucket of every timed flight row computed by a Python function."""
    rows = load_flights(spark, root).where(F.col("delay").isNotNull()).select("drop_file", "line_no", "delay")

    def bucket(delay: int) -> int:
        return delay - delay % 15

    return map_rows(rows, bucket, "bigint", ["delay"], "bucket")


def filter_rows_step(spark: SparkSession, root: str) -> DataFrame:
    """Flight rows with a positive delay, chosen by a Python predicate."""
    rows = load_flights(spark, root).select("drop_file", "line_no", "airport", "delay")

    def positive(delay) -> bool:
        return delay is not None and delay > 0

    return filter_rows(rows, positive, ["delay"])


def flat_map_rows_step(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered customer data line, one output per plain comma field (zero for blank lines)."""
    lines = load_customer_lines(spark, root).where(F.col("line_no") != 1).select("drop_file", "line_no", "line")

    def fields(row: dict):
        text = row["line"][:-1] if row["line"].endswith("\r") else row["line"]
        if not text:
            return None
        return [{"drop_file": row["drop_file"], "line_no": row["line_no"], "pos": i, "field": f} for i, f in enumerate(text.split(","))]

    return flat_map_rows(lines, fields, "drop_file string, line_no int, pos int, field string")


def map_with_setup_step(spark: SparkSession, root: str) -> DataFrame:
    """Dump lines parsed with a pattern compiled once per task; bad lines give no row."""
    lines = load_dump_lines(spark, root).select("drop_file", "line_no", "line")
    item = r"""(?:'([^'"\\]*)'|"([^'"\\]*)")"""
    pattern = r"\[" + item + r" *, *" + item + r" *, *" + item + r"\]"

    def setup():
        return re.compile(pattern)

    def parse(compiled, row: dict):
        text = row["line"][:-1] if row["line"].endswith("\r") else row["line"]
        m = compiled.fullmatch(text)
        if not m:
            return None
        g = m.groups()
        values = [(g[2 * i] if g[2 * i] is not None else g[2 * i + 1]) for i in range(3)]
        return [{"drop_file": row["drop_file"], "line_no": row["line_no"], **dict(zip(TRIPLE_FIELDS, values))}]

    return map_with_setup(
        lines, setup, parse, "drop_file string, line_no int, customer_id string, customer_unique_id string, zip_code string"
    )
