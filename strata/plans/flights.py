"""Flight delay reports over delivered flight files.

Every job reads the ``flight_lines`` landing table (one row per physical line
of each delivered file) from ``root`` and parses it with
:func:`strata.sources.landing.flight_rows`; the parse is a projection, so the
scan reads only the columns a job needs. Aggregations are single
``groupBy``\\ s with a partial (map-side) phase, which keeps a destination
airport holding a large share of all flights from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import strip_trailing_cr
from strata.operators.combine import join_small
from strata.session import new_work_path, read_table, materialize, unique_table_name
from strata.sources.landing import (
    DELIVERY_ORDER,
    FLIGHT_FIELDS,
    FLIGHT_HEADER,
    FLIGHT_ROW_COLUMNS,
    FLIGHT_ROW_SCHEMA,
    check_schema,
    flight_rows,
    parse_flight_lines,
)
from strata.sources.sinks import append_table, format_records, write_text

# Declared schema of the delay report table.
DELAY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("airport", T.StringType()),
        T.StructField("delay_count", T.LongType()),
        T.StructField("delay_total", T.LongType()),
    ]
)


def load_flight_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_lines")


def load_flights(spark: SparkSession, root: str) -> DataFrame:
    """Typed flight rows parsed from ``<root>/flight_lines.parquet``."""
    return flight_rows(load_flight_lines(spark, root))


def _positive(rows: DataFrame, column: str = "delay") -> DataFrame:
    return rows.where(F.col(column) > 0)


# ---------------------------------------------------------------- reports


def delay_report_of(rows: DataFrame) -> DataFrame:
    """Count and total of positive arrival delays per airport, from flight rows."""
    return (
        _positive(rows)
        .groupBy("airport")
        .agg(F.count(F.lit(1)).alias("delay_count"), F.sum("delay").alias("delay_total"))
    )


def delay_totals_of(rows: DataFrame) -> DataFrame:
    """Total positive arrival delay per destination airport; airports with none are absent."""
    return _positive(rows).groupBy("airport").agg(F.sum("delay").alias("delay_total"))


def delay_totals(spark: SparkSession, root: str) -> DataFrame:
    """:func:`delay_totals_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return delay_totals_of(load_flights(spark, root))


def run_delay_report(spark: SparkSession, source: str, table: str, location: str | None = None) -> DataFrame:
    """Flagship job: compute the delay report from the landing table under
    ``source`` and append it to the catalog table ``table``.

    The table is created when missing; rows whose names or types differ from
    the declaration fail before anything is written. Running twice appends
    twice. The report is stored once in the shared folder, so the scan and
    aggregation run a single time for both the append and the returned rows.
    """
    report = delay_report_of(load_flights(spark, source)).select(
        "airport", F.col("delay_count").cast("bigint"), F.col("delay_total").cast("bigint")
    )
    report = materialize(report)
    append_table(report, table, DELAY_REPORT_SCHEMA, location)
    return report


def delay_report(spark: SparkSession, root: str) -> DataFrame:
    """The delay report appended to a fresh catalog table, returned as rows."""
    return run_delay_report(spark, root, unique_table_name("delay_report"))


def delay_report_nested_of(rows: DataFrame) -> DataFrame:
    """Delay report with count and total as one-item lists inside a ``delays`` record."""
    report = delay_report_of(rows)
    return report.select(
        "airport",
        F.struct(
            F.array(F.col("delay_count")).alias("delay_count"), F.array(F.col("delay_total")).alias("delay_total")
        ).alias("delays"),
    )


def delay_report_nested(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nested delay report, also saved as JSON text, one object per airport per line."""
    nested = materialize(delay_report_nested_of(load_flights(spark, root)))
    write_text(format_records(nested, "json"), out or new_work_path(spark, "delay_report_nested"))
    return nested


def delay_report_skip_header(spark: SparkSession, root: str) -> DataFrame:
    """Delay report after dropping line 1 of every file, header or not.

    Files delivered without a header lose their first flight, as when a
    reader is told every file has a header.
    """
    lines = load_flight_lines(spark, root).where(F.col("line_no") != 1)
    return delay_report_of(flight_rows(lines))


def departure_delay_report_of(rows: DataFrame) -> DataFrame:
    """Count and total of positive departure delays per origin airport."""
    return (
        _positive(rows, "departure_delay")
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("dep_delay_count"), F.sum("departure_delay").alias("dep_delay_total"))
    )


def departure_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """:func:`departure_delay_report_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return departure_delay_report_of(load_flights(spark, root))


def airline_daily_delays_of(rows: DataFrame) -> DataFrame:
    """Per airline and flight date: flights, delayed flights, positive delay total and mean delay."""
    positive = F.col("delay") > 0
    return rows.groupBy("airline_id", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(positive).alias("delayed"),
        F.coalesce(F.sum(F.when(positive, F.col("delay"))), F.lit(0)).cast("bigint").alias("delay_total"),
        F.avg("delay").alias("avg_delay"),
    )


def airline_daily_delays(spark: SparkSession, root: str) -> DataFrame:
    """:func:`airline_daily_delays_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return airline_daily_delays_of(load_flights(spark, root))


def airport_traffic_of(rows: DataFrame) -> DataFrame:
    """Per destination airport: flights, timed flights, on-time flights and on-time share."""
    out = rows.groupBy("airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("delay").alias("timed"),
        F.count_if(F.col("delay") <= 0).alias("on_time"),
    )
    share = F.when(F.col("timed") > 0, F.col("on_time") / F.col("timed"))
    return out.withColumn("on_time_share", share.cast("double"))


def airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """:func:`airport_traffic_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return airport_traffic_of(load_flights(spark, root))


def top_delayed_airports_of(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airports with the largest positive delay total, ranked from 1.

    Ties go to the smaller airport code. ``orderBy().limit()`` plans a
    per-partition top-k and a merge of ``k`` rows per task, never a global sort.
    """
    report = delay_report_of(rows)
    top = report.orderBy(F.col("delay_total").desc(), F.col("airport").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("delay_total").desc(), F.col("airport").asc()))
    return top.select(rank.alias("rank"), "airport", "delay_count", "delay_total")


def top_delayed_airports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """:func:`top_delayed_airports_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return top_delayed_airports_of(load_flights(spark, root), k)


def worst_flights_per_airport_of(rows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most delayed flight rows at each destination airport.

    Ordered by delay descending, then record_id, drop_file and line_no. The
    rank filter is planned with a group limit before the shuffle, so each
    task forwards at most ``k`` rows per airport even for a hot airport.
    """
    rows = rows.where(F.col("delay").isNotNull())
    w = Window.partitionBy("airport").orderBy(
        F.col("delay").desc(), F.col("record_id").asc(), F.col("drop_file").asc(), F.col("line_no").asc()
    )
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("airport", "rank", "record_id", "flight_date", "delay", "drop_file", "line_no")


def worst_flights_per_airport(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """:func:`worst_flights_per_airport_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return worst_flights_per_airport_of(load_flights(spark, root), k)


def delay_rollup_of(rows: DataFrame) -> DataFrame:
    """Positive delay count and total by airline and airport, with airline subtotals and a grand total."""
    rows = _positive(rows)
    rolled = rows.rollup("airline_id", "airport").agg(
        F.count(F.lit(1)).alias("delay_count"), F.sum("delay").alias("delay_total"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "airline_airport").when(F.col("_g") == 1, "airline").otherwise("all")
    return rolled.select(level.alias("level"), "airline_id", "airport", "delay_count", "delay_total")


def delay_rollup(spark: SparkSession, root: str) -> DataFrame:
    """:func:`delay_rollup_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return delay_rollup_of(load_flights(spark, root))


def delay_histogram_of(rows: DataFrame, width: int = 15) -> DataFrame:
    """Number of flights per airport and ``width``-minute delay bucket.

    A bucket is the largest multiple of ``width`` not above the delay, so
    -3 falls in -15 and 15 in 15.
    """
    rows = rows.where(F.col("delay").isNotNull())
    bucket = (F.col("delay") - F.pmod(F.col("delay"), F.lit(width))).cast("bigint")
    return rows.groupBy("airport", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def delay_histogram(spark: SparkSession, root: str, width: int = 15) -> DataFrame:
    """:func:`delay_histogram_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return delay_histogram_of(load_flights(spark, root), width)


def airport_rolling_week_of(rows: DataFrame) -> DataFrame:
    """Daily positive delay total per airport with a trailing seven-day total.

    Days are first reduced to one row per airport and date, so the range
    window only sees calendar-sized groups.
    """
    daily = rows.groupBy("airport", "flight_date").agg(
        F.coalesce(F.sum(F.when(F.col("delay") > 0, F.col("delay"))), F.lit(0)).cast("bigint").alias("day_total")
    )
    day_no = F.unix_date(F.col("flight_date"))
    w = Window.partitionBy("airport").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("week_total", F.sum("day_total").over(w).cast("bigint"))


def airport_rolling_week(spark: SparkSession, root: str) -> DataFrame:
    """:func:`airport_rolling_week_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return airport_rolling_week_of(load_flights(spark, root))


def approx_delay_percentiles_of(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per airport.

    Quantile sketches are merged map-side; with ``accuracy`` 10000 the rank
    error is at most n/10000. ``n`` is exact.
    """
    rows = rows.where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("airport").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "airport", "n", *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def approx_delay_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """:func:`approx_delay_percentiles_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return approx_delay_percentiles_of(load_flights(spark, root), accuracy)


def approx_distinct_flight_numbers_of(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct (airline_id, flight_number) pairs per destination airport.

    HyperLogLog++ sketches merge map-side; pairs with a NULL part are ignored.
    """
    pair = F.when(
        F.col("airline_id").isNotNull() & F.col("flight_number").isNotNull(), F.struct("airline_id", "flight_number")
    )
    return rows.groupBy("airport").agg(F.approx_count_distinct(pair, rsd).cast("bigint").alias("distinct_flights"))


def approx_distinct_flight_numbers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """:func:`approx_distinct_flight_numbers_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return approx_distinct_flight_numbers_of(load_flights(spark, root), rsd)


def delay_outliers_of(rows: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Flight rows whose delay lies more than ``sigmas`` population standard
    deviations above their airport's mean, with their z-score.

    Airport statistics are a per-airport aggregate (map-side partial
    moments), stored and counted, then broadcast back to the flight rows, so
    the rows are never shuffled by airport and a hot airport costs nothing
    extra.
    """
    rows = rows.where(F.col("delay").isNotNull())
    stats = rows.groupBy("airport").agg(F.avg("delay").alias("mu"), F.stddev_pop("delay").alias("sigma"))
    joined = join_small(rows, stats, "airport").where(
        (F.col("sigma") > 0) & (F.col("delay") > F.col("mu") + F.lit(sigmas) * F.col("sigma"))
    )
    z = (F.col("delay") - F.col("mu")) / F.col("sigma")
    return joined.select("drop_file", "line_no", "airport", "record_id", "delay", z.alias("z"))


def delay_outliers(spark: SparkSession, root: str, sigmas: float = 3.0) -> DataFrame:
    """:func:`delay_outliers_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return delay_outliers_of(load_flights(spark, root), sigmas)


def delay_regression_by_airport_of(rows: DataFrame) -> DataFrame:
    """Per airport, least-squares fit of arrival delay on departure delay.

    slope = cov(x, y) / var(x), intercept = mean(y) - slope * mean(x) and r2
    the squared correlation; NULL where x (or, for r2, y) is constant, which
    is told by its extremes, as merged variances are not exactly zero. All
    moments are one aggregate with map-side partial states.
    """
    rows = rows.where(F.col("delay").isNotNull() & F.col("departure_delay").isNotNull())
    x = F.col("departure_delay").cast("double")
    y = F.col("delay").cast("double")
    m = rows.groupBy("airport").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        (F.max(x) > F.min(x)).alias("x_varies"),
        (F.max(y) > F.min(y)).alias("y_varies"),
    )
    slope = F.when(F.col("x_varies"), F.col("cxy") / F.col("vx"))
    intercept = F.col("my") - slope * F.col("mx")
    r2 = F.when(F.col("x_varies") & F.col("y_varies"), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return m.select("airport", "n", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def delay_regression_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """:func:`delay_regression_by_airport_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return delay_regression_by_airport_of(load_flights(spark, root))


def late_arrivals_of(rows: DataFrame, days: int = 7) -> DataFrame:
    """Per destination airport: flight rows landing ``days`` or more days after the flight."""
    lag = F.date_diff(F.to_date("received_at"), F.col("flight_date"))
    out = rows.groupBy("airport").agg(
        F.count_if(lag >= days).alias("late_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    return out.where(F.col("late_rows") > 0)


def late_arrivals(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """:func:`late_arrivals_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return late_arrivals_of(load_flights(spark, root), days)


def route_delay_report_of(rows: DataFrame) -> DataFrame:
    """Count, total and maximum positive arrival delay per route."""
    return (
        _positive(rows)
        .groupBy("origin", "airport")
        .agg(F.count(F.lit(1)).alias("delay_count"), F.sum("delay").alias("delay_total"), F.max("delay").alias("max_delay"))
    )


def route_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """:func:`route_delay_report_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return route_delay_report_of(load_flights(spark, root))


def route_monthly_trend_of(rows: DataFrame) -> DataFrame:
    """Monthly positive delay total per route beside the previous calendar month's total."""
    rows = _positive(rows)
    month = F.trunc("flight_date", "month")
    monthly = rows.groupBy("origin", "airport", month.alias("month")).agg(F.sum("delay").alias("delay_total"))
    w = Window.partitionBy("origin", "airport").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("delay_total").over(w)
    is_adjacent = prev_month == F.add_months(F.col("month"), -1)
    return monthly.select(
        "origin", "airport", "month", "delay_total", F.when(is_adjacent, prev_total).alias("prev_total")
    )


def route_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """:func:`route_monthly_trend_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return route_monthly_trend_of(load_flights(spark, root))


def airline_monthly_rank_of(rows: DataFrame) -> DataFrame:
    """Monthly on-time share of each airline and its dense rank among airlines that month."""
    rows = rows.where(F.col("airline_id").isNotNull() & F.col("delay").isNotNull())
    month = F.trunc("flight_date", "month")
    monthly = rows.groupBy(month.alias("month"), "airline_id").agg(
        F.count(F.lit(1)).alias("timed"), F.count_if(F.col("delay") <= 0).alias("_on_time")
    )
    share = (F.col("_on_time") / F.col("timed")).cast("double")
    monthly = monthly.withColumn("on_time_share", share)
    w = Window.partitionBy("month").orderBy(F.col("on_time_share").desc())
    return monthly.select("month", "airline_id", "timed", "on_time_share", F.dense_rank().over(w).cast("int").alias("rank"))


def airline_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    """:func:`airline_monthly_rank_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return airline_monthly_rank_of(load_flights(spark, root))


# ------------------------------------------------------- records and files


def flights_latest_of(rows: DataFrame) -> DataFrame:
    """One row per record_id: the latest delivery by received_at, drop_file, line_no."""
    others = [c for c in FLIGHT_ROW_COLUMNS if c != "record_id"]
    pick = F.max_by(F.struct(*others), F.struct(*DELIVERY_ORDER))
    return rows.groupBy("record_id").agg(pick.alias("_r")).select("_r.*", "record_id").select(*FLIGHT_ROW_COLUMNS)


def flights_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current row per flight record: re-deliveries collapse, corrections apply."""
    return flights_latest_of(load_flights(spark, root))


def flight_corrections_of(rows: DataFrame) -> DataFrame:
    """Flight records delivered with differing field sets, with their first and last delay.

    Two aggregation levels: distinct field sets per record (NULLs equal),
    then per record the count of sets and the delays of its earliest and
    latest rows. Both have map-side partial aggregation.
    """
    order = F.struct(*[F.col(c) for c in DELIVERY_ORDER], F.col("delay"))
    sets = rows.groupBy(*FLIGHT_FIELDS).agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    per_record = sets.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return per_record.where(F.col("versions") >= 2).select(
        "record_id", "versions", F.col("_first.delay").alias("first_delay"), F.col("_last.delay").alias("last_delay")
    )


def flight_corrections(spark: SparkSession, root: str) -> DataFrame:
    """:func:`flight_corrections_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return flight_corrections_of(load_flights(spark, root))


def drop_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Validation report per delivered flight file: lines by kind, quarantined lines and missing delays."""
    parsed = parse_flight_lines(load_flight_lines(spark, root))
    text = strip_trailing_cr(F.col("line"))
    out = parsed.groupBy("drop_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(text == "").alias("blank_lines"),
        F.count_if(text == FLIGHT_HEADER).alias("header_lines"),
        F.count_if("is_flight").alias("flight_rows"),
        F.count_if(F.col("is_flight") & F.col("delay").isNull()).alias("null_delays"),
    )
    return out.select(
        "drop_file",
        "received_at",
        "lines",
        "blank_lines",
        "header_lines",
        "flight_rows",
        (F.col("lines") - F.col("flight_rows")).alias("quarantined"),
        "null_delays",
    )


def duplicate_deliveries_of(rows: DataFrame) -> DataFrame:
    """Per delivered file: its flight rows and how many repeat an earlier delivered row.

    A row is a repeat unless it is the first occurrence, by received_at,
    drop_file and line_no, of its 12 parsed fields (NULLs equal). One scan:
    rows are first counted per field set and file (copies collapse map-side,
    even when one line is delivered very many times), the file holding the
    first occurrence of each field set is marked with a window over those
    per-file counts, and the counts are summed per file.
    """
    per = rows.groupBy(*FLIGHT_FIELDS, "drop_file").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*DELIVERY_ORDER)).alias("_first_here")
    )
    first_anywhere = F.min("_first_here").over(Window.partitionBy(*FLIGHT_FIELDS))
    per = per.withColumn("_originals", F.when(F.col("_first_here") == first_anywhere, 1).otherwise(0))
    return per.groupBy("drop_file").agg(
        F.sum("_n").alias("flight_rows"), (F.sum("_n") - F.sum("_originals")).alias("repeats")
    )


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """:func:`duplicate_deliveries_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return duplicate_deliveries_of(load_flights(spark, root))


def delay_report_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The delay report as it stood at the end of every delivery day.

    Daily increments per airport are accumulated with a window over the
    airport's own delivery days, then each cumulative value is repeated for
    the delivery days up to the airport's next increment by exploding a
    day-index range. Only output rows are generated: no cross product of
    airports and days. The calendar of delivery days is one row per day.
    """
    lines = load_flight_lines(spark, root)
    days = lines.select(F.to_date("received_at").alias("as_of")).distinct()
    days = days.select(
        "as_of",
        F.row_number().over(Window.orderBy("as_of")).alias("_idx"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_last"),
    )
    rows = _positive(flight_rows(lines)).withColumn("as_of", F.to_date("received_at"))
    daily = rows.groupBy("airport", "as_of").agg(F.count(F.lit(1)).alias("_n"), F.sum("delay").alias("_t"))
    days = materialize(days)
    daily = join_small(daily, days, "as_of")
    w = Window.partitionBy("airport").orderBy("_idx")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    spans = daily.select(
        "airport",
        "_idx",
        F.sum("_n").over(running).alias("delay_count"),
        F.sum("_t").over(running).alias("delay_total"),
        F.coalesce(F.lead("_idx").over(w) - 1, F.col("_last")).alias("_upto"),
    )
    exploded = spans.select(
        "airport", "delay_count", "delay_total", F.explode(F.sequence(F.col("_idx"), F.col("_upto"))).alias("_idx")
    )
    return join_small(exploded, days.select("_idx", "as_of"), "_idx").select("as_of", "airport", "delay_count", "delay_total")


# ------------------------------------------------------------ sampling


def flight_sample_of(rows: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of flight rows.

    Each row is kept when a seeded 64-bit hash of its line position falls
    below ``fraction``; the decision depends only on the row, so a rerun, or
    a run with other partitioning, keeps the same rows.
    """
    scale = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("drop_file"), F.col("line_no")), F.lit(scale))
    return rows.where(h < F.lit(int(round(fraction * scale))))


def flight_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """:func:`flight_sample_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return flight_sample_of(load_flights(spark, root), fraction, seed)


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined flight lines per delivery day and cause, to watch the quality of the feed.

    A line has the first cause that applies: blank, header, cut (fewer than 12 fields),
    over-long (more), bad date, other.
    """
    quarantined = parse_flight_lines(load_flight_lines(spark, root)).where(~F.col("is_flight"))
    text = strip_trailing_cr(F.col("line"))
    commas = F.length(text) - F.length(F.replace(text, F.lit(",")))
    cause = (
        F.when(text == "", "blank")
        .when(text == FLIGHT_HEADER, "header")
        .when(commas < len(FLIGHT_FIELDS) - 1, "cut")
        .when(commas > len(FLIGHT_FIELDS) - 1, "over-long")
        .when(F.col("flight_date").isNull(), "bad date")
        .otherwise("other")
    )
    return quarantined.groupBy(F.to_date("received_at").alias("delivery_day"), cause.alias("cause")).agg(F.count(F.lit(1)).alias("lines"))


def origin_punctuality_of(rows: DataFrame) -> DataFrame:
    """Share of departures on time per origin and month, beside the share of arrivals on time there.

    Every flight counts once for the airport it leaves and once for the one it
    reaches, in one aggregate.
    """
    ends = F.array(
        F.struct(F.col("origin").alias("code"), F.lit(True).alias("leaves"), F.col("departure_delay").alias("late")),
        F.struct(F.col("airport").alias("code"), F.lit(False).alias("leaves"), F.col("delay").alias("late")),
    )
    both = rows.select(F.trunc("flight_date", "month").alias("month"), F.explode(ends).alias("e")).select("month", "e.*")
    leaves, timed, on_time = F.col("leaves"), F.col("late").isNotNull(), F.col("late") <= 0
    counts = both.groupBy(F.col("code").alias("origin"), "month").agg(
        F.count_if(leaves).alias("flights"),
        F.count_if(leaves & timed).alias("timed"),
        F.count_if(leaves & on_time).alias("on_time"),
        F.count_if(~leaves & timed).alias("_arrivals"),
        F.count_if(~leaves & on_time).alias("_arrived"),
    )
    return counts.where("flights > 0").select(
        "origin",
        "month",
        "flights",
        "timed",
        "on_time",
        F.try_divide("on_time", "timed").alias("on_time_share"),
        F.try_divide("_arrived", "_arrivals").alias("arrival_share"),
    )


def origin_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """:func:`origin_punctuality_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return origin_punctuality_of(load_flights(spark, root))


def heavy_hitter_routes_of(rows: DataFrame, share: float = 0.003) -> DataFrame:
    """Routes carrying at least ``share`` of all flight rows, with their row counts.

    Counts per route are exact (a map-side combined aggregate), which meets
    any error bound an approximate sketch would; the total is summed from the
    route counts with a window over the already aggregated routes.
    """
    routes = rows.groupBy("origin", "airport").agg(F.count(F.lit(1)).alias("est_rows"))
    with_total = routes.withColumn("_total", F.sum("est_rows").over(Window.partitionBy()))
    return with_total.where(F.col("est_rows") >= F.lit(share) * F.col("_total")).select("origin", "airport", "est_rows")


def heavy_hitter_routes(spark: SparkSession, root: str, share: float = 0.003) -> DataFrame:
    """:func:`heavy_hitter_routes_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return heavy_hitter_routes_of(load_flights(spark, root), share)


# ------------------------------------------------------------- writing


def ingest_flight_lines(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse flight lines once and store typed rows and quarantined lines.

    One scan and one write, partitioned by ``kind``, produce both
    ``<out>/kind=flight`` (typed rows under the declared schema) and
    ``<out>/kind=quarantine`` (drop_file, line_no and line). Returns both,
    read back from storage.
    """
    parsed = parse_flight_lines(lines)
    check_schema(parsed.select(*FLIGHT_ROW_COLUMNS), FLIGHT_ROW_SCHEMA)
    kind = F.when(F.col("is_flight"), "flight").otherwise("quarantine")
    staged = parsed.select(
        *[F.col(c) for c in FLIGHT_ROW_COLUMNS],
        F.when(~F.col("is_flight"), F.col("line")).alias("line"),
        kind.alias("kind"),
    )
    staged.write.mode("overwrite").partitionBy("kind").parquet(out)
    spark = lines.sparkSession
    stored = spark.read.schema(staged.schema).parquet(out)
    rows = stored.where(F.col("kind") == "flight").select(*FLIGHT_ROW_COLUMNS)
    quarantine = stored.where(F.col("kind") == "quarantine").select("drop_file", "line_no", "line")
    return rows, quarantine


def flight_lines_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed flight table from delivered lines, with non-flight lines quarantined."""
    rows, _ = ingest_flight_lines(load_flight_lines(spark, root), out or new_work_path(spark, "flight_ingest"))
    return rows


def write_flights_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Write flight rows partitioned by flight month, replacing only the months present.

    Dynamic partition overwrite leaves months absent from ``rows`` as they
    are. Rows are rebalanced by month before writing: each task writes
    into one or a few month folders, and adaptive execution splits a large month
    over as many tasks as its size needs. Returns the whole table read back.
    """
    month = F.trunc("flight_date", "month")
    staged = rows.withColumn("month", month).hint("rebalance", "month")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    stored = rows.sparkSession.read.schema(staged.schema).parquet(path)
    return stored.select(*FLIGHT_ROW_COLUMNS, F.col("month").cast("date").alias("month"))


def flights_by_month_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flight rows written into a month-partitioned folder and read back."""
    return write_flights_by_month(load_flights(spark, root), out or new_work_path(spark, "flights_by_month"))


def airport_delay_share_of(rows: DataFrame) -> DataFrame:
    """Each airport's share of all positive delay minutes, per flight month.

    Shows how concentrated delays are: one aggregate to (month, airport),
    then the month total from a window over those already aggregated rows.
    """
    rows = _positive(rows)
    month = F.trunc("flight_date", "month")
    monthly = rows.groupBy(month.alias("month"), "airport").agg(F.sum("delay").alias("delay_total"))
    total = F.sum("delay_total").over(Window.partitionBy("month"))
    return monthly.select("month", "airport", "delay_total", (F.col("delay_total") / total).cast("double").alias("share"))


def airport_delay_share(spark: SparkSession, root: str) -> DataFrame:
    """:func:`airport_delay_share_of` over the flight rows of ``<root>/flight_lines.parquet``."""
    return airport_delay_share_of(load_flights(spark, root))
