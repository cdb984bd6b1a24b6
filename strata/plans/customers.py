"""Customer loads: quote-aware ingest, layered load, current table, history and profiles.

Jobs read the ``customer_lines`` landing table (and ``dump_lines`` for saved
text dumps) from ``root``. Delivery order is ``received_at, drop_file,
line_no``; every "latest" or "earliest" pick is a ``max_by``/``min_by``
aggregate over that order, which reduces a customer re-sent many times inside
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import csv_quote, fold_city, normalize_upper, parse_long, strip_trailing_cr
from strata.operators.aggregates import all_digits, dedup_by_key, last_by_key
from strata.operators.changes import DELETE, INSERT, UNCHANGED, UPDATE
from strata.operators.sequences import consecutive_pairs, delivery_versions
from strata.session import new_work_path, read_table, materialize, unique_table_name
from strata.sources.landing import (
    CUSTOMER_ROW_COLUMNS,
    CUSTOMER_ROW_SCHEMA,
    DELIVERY_ORDER,
    TRIPLE_FIELDS,
    check_schema,
    customer_rows,
    dump_triples,
    parse_customer_lines,
    parse_dump_lines,
    parse_trusted_lines,
    trusted_triples,
)
from strata.sources.sinks import append_table, format_records, write_text
from strata.sources.versioned import last_batch, read_batches, write_batch

# Declared schema of the refined customer table.
REFINED_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("zip_code", T.LongType()),
    ]
)
CURRENT_VALUES = ["customer_unique_id", "zip_code", "city", "state"]
CURRENT_COLUMNS = ["customer_id", *CURRENT_VALUES, "updated_at"]


def load_customer_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_lines")


def load_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_lines")


# ------------------------------------------------------------------ ingest


def ingest_customer_lines(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse customer lines once; store customer rows and quarantined lines.

    One scan and one write partitioned by ``kind`` produce
    ``<out>/kind=row`` under the declared 5-field schema and
    ``<out>/kind=quarantine``. Headers and blank lines are not stored.
    """
    parsed = parse_customer_lines(lines).where(F.col("kind").isin("row", "quarantine"))
    check_schema(parsed.select(*CUSTOMER_ROW_COLUMNS), CUSTOMER_ROW_SCHEMA)
    staged = parsed.select(
        *CUSTOMER_ROW_COLUMNS, F.when(F.col("kind") == "quarantine", F.col("line")).alias("line"), "kind"
    )
    staged.write.mode("overwrite").partitionBy("kind").parquet(out)
    stored = lines.sparkSession.read.schema(staged.schema).parquet(out)
    rows = stored.where(F.col("kind") == "row").select(*CUSTOMER_ROW_COLUMNS)
    quarantine = stored.where(F.col("kind") == "quarantine").select("drop_file", "line_no", "line")
    return rows, quarantine


def customer_lines_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customer rows of delivered CSV files, with malformed lines quarantined."""
    rows, _ = ingest_customer_lines(load_customer_lines(spark, root), out or new_work_path(spark, "customer_ingest"))
    return rows


# ----------------------------------------------------------- current table


def applicable(rows: DataFrame) -> DataFrame:
    """Customer rows whose zip reads as an integer, with ``zip_code`` as that integer."""
    zip_value = parse_long(F.col("zip_code"))
    return rows.withColumn("zip_code", zip_value).where(F.col("zip_code").isNotNull())


def customer_states(rows: DataFrame) -> DataFrame:
    """Delivered customer rows as the table states they ask for; rows with an invalid zip ask for none."""
    return applicable(rows).select(
        "customer_id", *CURRENT_VALUES, F.col("received_at").alias("updated_at"), "drop_file", "line_no"
    )


def latest_states(states: DataFrame) -> DataFrame:
    """The last delivered state of every customer; merging some of them again changes nothing."""
    order = ("updated_at", "drop_file", "line_no")
    pick = F.max_by(F.struct(*CURRENT_VALUES, *order), F.struct(*order))
    return states.groupBy("customer_id").agg(pick.alias("_r")).select("customer_id", "_r.*")


# The current customer table as stored: values plus the delivery position
# that last set them.
CURRENT_STATE_SCHEMA = (
    "customer_id string, customer_unique_id string, zip_code bigint, city string, state string, "
    "updated_at timestamp_ntz, drop_file string, line_no int"
)


def current_customers_of(rows: DataFrame) -> DataFrame:
    """The current customer table from all delivered customer rows."""
    return latest_states(customer_states(rows)).select(*CURRENT_COLUMNS)


def store_customer_changes(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Store the customers that delivered rows insert or update, as changes of the current customer table."""
    write_batch(latest_states(customer_states(rows)), table_path, batch_id)


def read_current_customers(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored current customer table: the latest delivery of every customer."""
    return latest_states(read_batches(spark, table_path, CURRENT_STATE_SCHEMA)).select(*CURRENT_COLUMNS)


def upsert_current_table(rows: DataFrame, table_path: str) -> DataFrame:
    """Upsert delivered customer rows into the stored current customer table.

    Only the delivered customers are written; readers merge them, latest delivery winning. So
    applying the same rows again, or in another batching, gives an equal table.
    Returns the current rows.
    """
    spark = rows.sparkSession
    store_customer_changes(rows, table_path, last_batch(read_batches(spark, table_path, CURRENT_STATE_SCHEMA)) + 1)
    return read_current_customers(spark, table_path)


def customer_upsert(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Maintain the current customer table: one row per customer with its latest applicable delivery."""
    rows = customer_rows(load_customer_lines(spark, root))
    return upsert_current_table(rows, table_path or new_work_path(spark, "current_customers"))


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_customers_of(customer_rows(load_customer_lines(spark, root)))


def customers_per_state_of(current: DataFrame) -> DataFrame:
    """Current customers and distinct zip codes per state (trimmed, upper-cased)."""
    return current.groupBy(normalize_upper("state").alias("state")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_distinct("zip_code").alias("zips")
    )


def customers_per_state(spark: SparkSession, root: str) -> DataFrame:
    """:func:`customers_per_state_of` over the current customers of ``<root>/customer_lines.parquet``."""
    return customers_per_state_of(_current(spark, root))


def approx_distinct_zips_per_state_of(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct zip codes per state among current customers (HyperLogLog++)."""
    return current.groupBy(normalize_upper("state").alias("state")).agg(
        F.approx_count_distinct("zip_code", rsd).cast("bigint").alias("est_zips")
    )


def approx_distinct_zips_per_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """:func:`approx_distinct_zips_per_state_of` over the current customers of ``<root>/customer_lines.parquet``."""
    return approx_distinct_zips_per_state_of(_current(spark, root), rsd)


def city_counts_normalized_of(current: DataFrame) -> DataFrame:
    """Current customers per state and folded city name, with the number of raw spellings."""
    return current.groupBy(normalize_upper("state").alias("state"), fold_city("city").alias("city_key")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_distinct("city").alias("spellings")
    )


def city_counts_normalized(spark: SparkSession, root: str) -> DataFrame:
    """:func:`city_counts_normalized_of` over the current customers of ``<root>/customer_lines.parquet``."""
    return city_counts_normalized_of(_current(spark, root))


def repeat_customers_of(current: DataFrame) -> DataFrame:
    """Persons (unique ids) holding two or more customer ids, with their number of states."""
    out = current.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("ids"), F.count_distinct(normalize_upper("state")).alias("states")
    )
    return out.where(F.col("ids") >= 2)


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """:func:`repeat_customers_of` over the current customers of ``<root>/customer_lines.parquet``."""
    return repeat_customers_of(_current(spark, root))


def zip_state_conflicts_of(current: DataFrame) -> DataFrame:
    """Positive zip codes that current customers claim in two or more states."""
    current = current.where(F.col("zip_code") > 0).withColumn("_state", normalize_upper("state"))
    current = current.where(F.col("_state").isNotNull())
    out = current.groupBy("zip_code").agg(F.count_distinct("_state").alias("states"), F.count(F.lit(1)).alias("customers"))
    return out.where(F.col("states") >= 2)


def zip_state_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """:func:`zip_state_conflicts_of` over the current customers of ``<root>/customer_lines.parquet``."""
    return zip_state_conflicts_of(_current(spark, root))


def customers_text_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current customers rendered as CSV text lines with ``NULL`` for missing values; also saved as text."""
    cur = _current(spark, root)
    fields = [F.col(c).cast("string") for c in ["customer_id", "customer_unique_id", "zip_code", "city", "state"]]
    line = F.concat_ws(",", *[F.coalesce(csv_quote(f), F.lit("NULL")) for f in fields])
    lines = materialize(cur.select("customer_id", line.alias("line")))
    write_text(lines.select("line"), out or new_work_path(spark, "customers_text"))
    return lines


# ------------------------------------------------------------ history


def customer_versions_of(rows: DataFrame) -> DataFrame:
    """Versioned history per customer: a new version whenever delivered values change.

    Applicable rows (integer zip) are ordered by delivery; a row starts a
    version when its delivered values, zip text included, differ exactly
    (NULL-safe) from the previous applicable row of the same customer. The
    versions carry the zip as its integer. Built with
    :func:`strata.operators.sequences.delivery_versions`, so a customer
    re-sent in very many files never lands whole in one task.
    """
    rows = rows.where(parse_long(F.col("zip_code")).isNotNull())
    rows = rows.select("customer_id", *CURRENT_VALUES, *DELIVERY_ORDER)
    out = delivery_versions(rows, "customer_id", CURRENT_VALUES)
    return out.select(
        "customer_id",
        "version",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "customer_unique_id",
        parse_long(F.col("zip_code")).alias("zip_code"),
        "city",
        "state",
    )


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each customer across deliveries with validity times and a current flag."""
    return customer_versions_of(customer_rows(load_customer_lines(spark, root)))


def customer_moves(spark: SparkSession, root: str) -> DataFrame:
    """Moves between states, counted over consecutive versions of each customer."""
    versions = customer_history(spark, root).select("customer_id", "version", normalize_upper("state").alias("state"))
    pairs = consecutive_pairs(versions, "customer_id", "state")
    moves = pairs.where(~F.col("from_state").eqNullSafe(F.col("to_state")))
    return moves.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("moves"))


def customer_snapshot_diff(
    spark: SparkSession, root: str, earlier: str = "2025-07-01", later: str = "2026-01-01"
) -> DataFrame:
    """Label each customer insert, update, delete or unchanged between two cut-off times.

    Both states come from one aggregate: per customer, the latest applicable
    values delivered before each cut-off (``max_by`` ignores rows whose
    ordering is NULL, i.e. rows after the cut-off).
    """
    rows = applicable(customer_rows(load_customer_lines(spark, root)))
    order = F.struct(*DELIVERY_ORDER)
    values = F.struct(*CURRENT_VALUES)

    def state_before(cutoff: str) -> Column:
        before = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
        return F.max_by(values, F.when(before, order))

    states = rows.groupBy("customer_id").agg(state_before(earlier).alias("_cur"), state_before(later).alias("_inc"))
    change = (
        F.when(F.col("_cur").isNotNull() & F.col("_inc").isNotNull() & F.col("_cur").eqNullSafe(F.col("_inc")), UNCHANGED)
        .when(F.col("_inc").isNull(), DELETE)
        .when(F.col("_cur").isNull(), INSERT)
        .otherwise(UPDATE)
    )
    present = F.col("_cur").isNotNull() | F.col("_inc").isNotNull()
    return states.where(present).select("customer_id", change.alias("change"))


# --------------------------------------------------------------- profile


def customer_drop_profile(spark: SparkSession, root: str) -> DataFrame:
    """Validation report per delivered customer file: lines by kind, quarantined lines, invalid zips."""
    parsed = parse_customer_lines(load_customer_lines(spark, root))
    blank = (F.col("line_no") != 1) & (strip_trailing_cr(F.col("line")) == "")
    is_row = F.col("kind") == "row"
    out = parsed.groupBy("drop_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(is_row).alias("customer_rows"),
        F.count_if(is_row & parse_long(F.col("zip_code")).isNull()).alias("bad_zips"),
    )
    quarantined = F.col("lines") - 1 - F.col("blank_lines") - F.col("customer_rows")
    return out.select(
        "drop_file", "received_at", "lines", "blank_lines", "customer_rows", quarantined.alias("quarantined"), "bad_zips"
    )


# ------------------------------------------------------- trusted triples


def _triples(spark: SparkSession, root: str) -> DataFrame:
    return trusted_triples(load_customer_lines(spark, root))


def valid_zip_triples(triples: DataFrame) -> DataFrame:
    """Trusted triples whose zip reads as an integer, with ``zip_value`` added."""
    return triples.withColumn("zip_value", parse_long(F.col("zip_code"))).where(F.col("zip_value").isNotNull())


def refined_customers_of(triples: DataFrame) -> DataFrame:
    """Refined rows: valid-zip triples, the earliest per customer, zip as an integer."""
    valid = valid_zip_triples(triples).select(
        "customer_id", "customer_unique_id", F.col("zip_value").alias("zip_code"), *DELIVERY_ORDER
    )
    return dedup_by_key(valid, "customer_id", DELIVERY_ORDER).select("customer_id", "customer_unique_id", "zip_code")


def zip_check(spark: SparkSession, root: str) -> DataFrame:
    """One verdict over all trusted triples: are all zip codes digits only, and how many are not."""
    return all_digits(_triples(spark, root), "zip_code")


def zip_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Trusted triples whose zip cannot be read as an integer, with their source line."""
    triples = _triples(spark, root)
    return triples.where(parse_long(F.col("zip_code")).isNull()).select("drop_file", "line_no", "customer_id", "zip_code")


def customers_filtered(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Triples with a positive zip, the earliest per customer, text unchanged; also saved as CSV text."""
    triples = valid_zip_triples(_triples(spark, root)).where(F.col("zip_value") > 0)
    first = dedup_by_key(triples.select(*TRIPLE_FIELDS, *DELIVERY_ORDER), "customer_id", DELIVERY_ORDER)
    result = materialize(first.select(*TRIPLE_FIELDS))
    write_text(format_records(result, "csv"), out or new_work_path(spark, "customers_filtered"))
    return result


def customers_distinct(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct trusted triples, compared exactly; also saved as CSV text."""
    result = materialize(_triples(spark, root).select(*TRIPLE_FIELDS).distinct())
    write_text(format_records(result, "csv"), out or new_work_path(spark, "customers_distinct"))
    return result


def run_layered_load(spark: SparkSession, source: str, layer_root: str, table: str) -> DataFrame:
    """Carry delivered customer files through the four storage layers.

    * transient: the data lines (all but line 1 of each file) as delivered;
    * raw: the transient lines, stored again durably, unchanged;
    * trusted: unquoted text triples; lines with fewer than 5 plain fields
      go to ``trusted_quarantine``;
    * refined: triples with an integer zip, the earliest per customer, zip as
      an integer, appended to the catalog table ``table``.

    Each layer is written once and the next layer starts from the stored
    rows, so every stage can be inspected or rerun from its input.
    """
    lines = read_table(spark, source, "customer_lines")
    root = layer_root.rstrip("/")
    data = lines.where(F.col("line_no") != 1).select("drop_file", "line_no", "received_at", "line")
    data.write.mode("overwrite").parquet(f"{root}/transient")
    transient = spark.read.parquet(f"{root}/transient")
    transient.write.mode("overwrite").parquet(f"{root}/raw")
    raw = spark.read.parquet(f"{root}/raw")
    judged = parse_trusted_lines(raw).where(F.col("kind").isin("triple", "quarantine"))
    staged = judged.select(
        "drop_file", "line_no", "received_at", *TRIPLE_FIELDS,
        F.when(F.col("kind") == "quarantine", F.col("line")).alias("line"), "kind",
    )
    staged.write.mode("overwrite").partitionBy("kind").parquet(f"{root}/trusted_all")
    stored = spark.read.schema(staged.schema).parquet(f"{root}/trusted_all")
    trusted = stored.where(F.col("kind") == "triple").select("drop_file", "line_no", "received_at", *TRIPLE_FIELDS)
    refined = refined_customers_of(trusted)
    refined.write.mode("overwrite").parquet(f"{root}/refined")
    refined = spark.read.parquet(f"{root}/refined")
    append_table(refined, table, REFINED_SCHEMA)
    return refined


def customers_layered(spark: SparkSession, root: str) -> DataFrame:
    """The four-layer customer load into a fresh layer folder and catalog table."""
    return run_layered_load(spark, root, new_work_path(spark, "customer_layers"), unique_table_name("customers_refined"))


# ----------------------------------------------------------------- dumps


def ingest_dump_lines(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse dump lines once; store good triples and quarantined lines.

    One scan and one write partitioned by ``kind`` produce ``<out>/kind=good``
    and ``<out>/kind=quarantine``; both are returned, read back.
    """
    parsed = parse_dump_lines(lines)
    kind = F.when(F.col("is_good"), "good").otherwise("quarantine")
    staged = parsed.select(
        "drop_file", "line_no", *TRIPLE_FIELDS, F.when(~F.col("is_good"), F.col("line")).alias("line"), kind.alias("kind")
    )
    staged.write.mode("overwrite").partitionBy("kind").parquet(out)
    stored = lines.sparkSession.read.schema(staged.schema).parquet(out)
    good = stored.where(F.col("kind") == "good").select("drop_file", "line_no", *TRIPLE_FIELDS)
    quarantine = stored.where(F.col("kind") == "quarantine").select("drop_file", "line_no", "line")
    return good, quarantine


def dump_lines_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customer triples from saved list-literal dump lines, one per good line; other lines quarantined."""
    good, _ = ingest_dump_lines(load_dump_lines(spark, root), out or new_work_path(spark, "dump_ingest"))
    return good


def dump_quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    """Dump lines that are not a list of three quoted strings."""
    parsed = parse_dump_lines(load_dump_lines(spark, root))
    return parsed.where(~F.col("is_good")).select("drop_file", "line_no", "line")


def dump_index_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Lookup from customer id to its other fields; the last good dump line wins."""
    triples = dump_triples(load_dump_lines(spark, root))
    return last_by_key(triples, "customer_id", ["drop_file", "line_no"]).select(*TRIPLE_FIELDS)


def trusted_union(spark: SparkSession, root: str) -> DataFrame:
    """Trusted triples from the CSV load and from saved dumps, every row kept with its source."""
    csv_side = _triples(spark, root).select(*TRIPLE_FIELDS, F.lit("customer_lines").alias("source"))
    dump_side = dump_triples(load_dump_lines(spark, root)).select(*TRIPLE_FIELDS, F.lit("dump_lines").alias("source"))
    return csv_side.unionByName(dump_side)


def customer_zip_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose zip code changed from one version to the next, with old and new zip.

    Pairs consecutive versions of the customer history by an equi-join on
    (customer_id, version).
    """
    versions = customer_history(spark, root)
    before = versions.select("customer_id", (F.col("version") + 1).alias("version"), F.col("zip_code").alias("old_zip"))
    after = versions.select("customer_id", "version", F.col("valid_from").alias("changed_at"), F.col("zip_code").alias("new_zip"))
    pairs = before.join(after, ["customer_id", "version"])
    return pairs.where(F.col("old_zip") != F.col("new_zip")).select("customer_id", "changed_at", "old_zip", "new_zip")
