"""Employee roster snapshots: co-grouping, change labels, merges and history.

Jobs read ``staff_snapshots`` (one row per employee per month-end snapshot,
with occasional copies) from ``root``. A snapshot pair is read in one scan
with the dates pushed down to Parquet, tagged by date and grouped once by
``emp_id``. Work across every consecutive pair of snapshots uses a small
calendar of snapshot dates instead of a loop on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.changes import CHANGE_KINDS, UNCHANGED, change_label, change_report as add_report_columns
from strata.operators.changes import change_labels, change_labels_tagged, upsert_by_key
from strata.operators.combine import join_small
from strata.operators.combine import cogroup_tagged
from strata.session import materialize, new_work_path, read_table
from strata.sources.versioned import latest_version, read_latest, write_version

ROW_FIELDS = ["name", "amount", "country", "department", "date_text"]
ROSTER_COLUMNS = ["emp_id", *ROW_FIELDS]
EPOCH = dt.date(1970, 1, 1)
DEFAULT_INCOMING = "2025-06-30"
DEFAULT_CURRENT = "2025-05-31"


def load_staff(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_snapshots")


def _date(d: str):
    return F.lit(d).cast("date")


def snapshot_pair(staff: DataFrame, incoming: str, current: str) -> DataFrame:
    """Co-group the incoming and current snapshots by ``emp_id``.

    ``data1`` holds the incoming rows and ``data2`` the current rows, each
    sorted ascending by the row fields with NULLs first, copies kept, empty
    (never NULL) for an absent side.
    """
    return cogroup_tagged(
        staff, "snap_date", {"data1": _date(incoming), "data2": _date(current)}, ["emp_id"], ROW_FIELDS
    )


def snapshot_cogroup(spark: SparkSession, root: str, incoming: str = DEFAULT_INCOMING, current: str = DEFAULT_CURRENT) -> DataFrame:
    """One row per employee key with the list of its rows in each snapshot."""
    return snapshot_pair(load_staff(spark, root), incoming, current)


def classified_pair(staff: DataFrame, incoming: str, current: str) -> DataFrame:
    pair = snapshot_pair(staff, incoming, current)
    return pair.withColumn("change", change_label(F.col("data1"), F.col("data2")))


def change_classify(spark: SparkSession, root: str, incoming: str = DEFAULT_INCOMING, current: str = DEFAULT_CURRENT) -> DataFrame:
    """Label each employee key insert, update, delete or unchanged ('suprime')."""
    return pair_labels(load_staff(spark, root), incoming, current)


def pair_labels(staff: DataFrame, incoming: str, current: str) -> DataFrame:
    """Change label per key between two snapshots, by exact row counts (no row lists)."""
    pair = staff.where(F.col("snap_date").isin(_date(incoming), _date(current)))
    return change_labels_tagged(pair, ["emp_id"], ROW_FIELDS, F.col("snap_date") == _date(incoming))


def change_report(spark: SparkSession, root: str, incoming: str = DEFAULT_INCOMING, current: str = DEFAULT_CURRENT) -> DataFrame:
    """Per key: change label, one flag per kind, and incoming then current rows in one list."""
    classified = classified_pair(load_staff(spark, root), incoming, current)
    report = add_report_columns(classified)
    return report.select("emp_id", "change", *CHANGE_KINDS, "rows")


def _calendar(staff: DataFrame) -> DataFrame:
    """Distinct snapshot dates with their position 1..n (one row per snapshot)."""
    dates = staff.select("snap_date").distinct()
    return dates.select("snap_date", F.row_number().over(Window.orderBy("snap_date")).alias("_idx"))


def change_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Keys per change kind for every pair of consecutive snapshots.

    Each row serves two pairs: as the incoming side of the pair ending at
    its snapshot and as the current side of the next pair. Rows are tagged
    with both pair numbers from a broadcast calendar of snapshot dates,
    labelled per pair and key by exact row counts, and counted.
    """
    staff = load_staff(spark, root)
    cal = _calendar(staff)
    indexed = join_small(staff, cal, "snap_date")
    roles = F.array(
        F.struct(F.col("_idx").alias("pair"), F.lit(True).alias("incoming")),
        F.struct((F.col("_idx") + 1).alias("pair"), F.lit(False).alias("incoming")),
    )
    tagged = indexed.select("emp_id", *ROW_FIELDS, F.explode(roles).alias("_role")).select(
        "emp_id", *ROW_FIELDS, "_role.pair", "_role.incoming"
    )
    # Pair p compares snapshot p-1 (current) with snapshot p (incoming); the
    # calendar join drops the pair after the last snapshot.
    pairs = cal.select(F.col("_idx").alias("pair"), "snap_date").where(F.col("pair") >= 2)
    tagged = join_small(tagged, pairs, "pair")
    labels = change_labels_tagged(tagged, ["snap_date", "emp_id"], ROW_FIELDS, F.col("incoming"))
    return labels.groupBy("snap_date", "change").agg(F.count(F.lit(1)).alias("keys"))


def snapshot_upsert(
    spark: SparkSession, root: str, incoming: str = DEFAULT_INCOMING, current: str = DEFAULT_CURRENT, out: str | None = None
) -> DataFrame:
    """New current roster: incoming rows replace or add keys, absent keys stay.

    Written as a table and returned as read back.
    """
    staff = load_staff(spark, root)
    inc = staff.where(F.col("snap_date") == _date(incoming)).select(*ROSTER_COLUMNS)
    cur = staff.where(F.col("snap_date") == _date(current)).select(*ROSTER_COLUMNS)
    path = out or new_work_path(spark, "roster_upsert")
    upsert_by_key(cur, inc, ["emp_id"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_roster(current: DataFrame, incoming: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Merge incoming rows into a current roster by key.

    Unchanged keys keep their current rows, updated and inserted keys take
    their incoming rows and deleted keys are removed. Writes the merged
    roster to ``<out>/roster`` and the number of keys per change kind to
    ``<out>/counts``; returns both, read back. Merging the same incoming rows
    into the result again changes nothing. Columns beyond ``ROSTER_COLUMNS`` are carried along and
    not compared. Rows are picked with semi joins
    against the per-key labels, so no key's rows are gathered into one list.
    """
    spark = current.sparkSession
    labels = materialize(change_labels(incoming, current, ["emp_id"], ROW_FIELDS), "roster-labels")
    kept = current.join(labels.where(F.col("change") == UNCHANGED), "emp_id", "left_semi")
    taken = incoming.join(labels.where(F.col("change") != UNCHANGED), "emp_id", "left_semi")
    merged = kept.unionByName(taken)
    merged.write.mode("overwrite").parquet(f"{out}/roster")
    counts = labels.groupBy("change").agg(F.count(F.lit(1)).alias("keys"))
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.schema(merged.schema).parquet(f"{out}/roster"), spark.read.schema(counts.schema).parquet(f"{out}/counts")


def snapshot_merge(spark: SparkSession, root: str, incoming: str = DEFAULT_INCOMING, current: str = DEFAULT_CURRENT) -> DataFrame:
    """The current roster after merging the incoming snapshot (inserts, updates, deletes)."""
    staff = load_staff(spark, root)
    cur, inc = (staff.where(F.col("snap_date") == _date(d)).select(*ROSTER_COLUMNS) for d in (current, incoming))
    roster, _ = merge_roster(cur, inc, new_work_path(spark, "roster_merge"))
    return roster


def update_roster(staff: DataFrame, state_root: str, max_snapshots: int | None = None) -> DataFrame:
    """Merge every snapshot of ``staff`` that is not merged yet into the roster stored at ``state_root``.

    Snapshots are merged in order of date, each into a version of its own that counts once it is
    recorded, so a restart after a stop at any point merges each one once.
    ``changed_on`` is the snapshot that last inserted or changed an employee. Returns the stored
    roster; ``max_snapshots`` stops early.
    """
    spark = staff.sparkSession
    schema = ", ".join(f"{c} {staff.schema[c].dataType.simpleString()}" for c in ROSTER_COLUMNS) + ", changed_on date"
    day = F.unix_date("snap_date")
    merged = latest_version(spark, state_root)
    pending = staff if merged is None else staff.where(day > merged)
    dates = sorted(r.snap_date for r in pending.select("snap_date").distinct().collect())  # one row a snapshot
    for date in dates[:max_snapshots]:
        incoming = staff.where(F.col("snap_date") == _date(str(date))).select(*ROSTER_COLUMNS, F.col("snap_date").alias("changed_on"))
        roster, _ = merge_roster(read_latest(spark, state_root, schema), incoming, new_work_path(spark, "roster_merge"))
        write_version(roster, state_root, (date - EPOCH).days)
    return read_latest(spark, state_root, schema)


def roster_merge_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Roster kept current snapshot by snapshot, with a stop after two and a restart."""
    state = new_work_path(spark, "roster_state")
    update_roster(load_staff(spark, root), state, max_snapshots=2)
    return update_roster(load_staff(spark, root), state)


def staff_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history per employee across all snapshots.

    The state of a key at a date is its sorted row list. A version is a
    maximal run of consecutive snapshot dates with an equal state; it is
    valid from the run's first date to the next snapshot date after the run
    (NULL when the run reaches the last snapshot).
    """
    staff = load_staff(spark, root)
    cal = _calendar(staff)
    states = staff.groupBy("emp_id", "snap_date").agg(F.sort_array(F.collect_list(F.struct(*ROW_FIELDS))).alias("rows"))
    states = join_small(states, cal, "snap_date")
    w = Window.partitionBy("emp_id").orderBy("_idx")
    prev_idx = F.lag("_idx").over(w)
    prev_rows = F.lag("rows").over(w)
    starts = prev_idx.isNull() | (prev_idx != F.col("_idx") - 1) | ~prev_rows.eqNullSafe(F.col("rows"))
    runs = states.withColumn("_run", F.sum(F.when(starts, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy("emp_id", "_run").agg(
        F.min("snap_date").alias("valid_from"), F.max("_idx").alias("_end"), F.min_by("rows", "_idx").alias("rows")
    )
    nxt = cal.select(F.col("_idx").alias("_next_idx"), F.col("snap_date").alias("valid_to"))
    spans = join_small(spans, nxt, F.col("_end") + 1 == F.col("_next_idx"), "left")
    return spans.select(
        "emp_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "rows"
    )


def department_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, row count and pay total per department for each snapshot."""
    staff = load_staff(spark, root)
    return staff.groupBy("snap_date", "department").agg(
        F.count_distinct("emp_id").alias("employees"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").alias("amount_total"),
    )


def staff_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys on more than one row within a snapshot, with their number of distinct rows."""
    staff = load_staff(spark, root)
    out = staff.groupBy("snap_date", "emp_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.struct(*ROW_FIELDS)).alias("distinct_rows")
    )
    return out.where(F.col("row_count") > 1)


def _single_state_pairs(staff: DataFrame) -> DataFrame:
    """Per key and consecutive snapshot pair where the key has one distinct row at both dates:
    the earlier and the later row (``prev`` and ``row``) and the later date."""
    cal = _calendar(staff)
    per_date = staff.groupBy("emp_id", "snap_date").agg(
        F.count_distinct(F.struct(*ROW_FIELDS)).alias("_distinct"), F.first(F.struct(*ROW_FIELDS)).alias("row")
    )
    per_date = join_small(per_date.where(F.col("_distinct") == 1), cal, "snap_date")
    w = Window.partitionBy("emp_id").orderBy("_idx")
    with_prev = per_date.select(
        "emp_id", "snap_date", "row", F.lag("row").over(w).alias("prev"), F.lag("_idx").over(w).alias("_prev_idx"), "_idx"
    )
    return with_prev.where(F.col("_prev_idx") == F.col("_idx") - 1)


def department_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Employees moving between departments from one snapshot to the next."""
    pairs = _single_state_pairs(load_staff(spark, root))
    moved = pairs.where(~F.col("prev.department").eqNullSafe(F.col("row.department")))
    return moved.groupBy(
        "snap_date", F.col("prev.department").alias("from_department"), F.col("row.department").alias("to_department")
    ).agg(F.count(F.lit(1)).alias("employees"))


def pay_changes(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose pay changed between consecutive snapshots, with old and new amount."""
    pairs = _single_state_pairs(load_staff(spark, root))
    changed = pairs.where(~F.col("prev.amount").eqNullSafe(F.col("row.amount")))
    return changed.select(
        "emp_id", "snap_date", F.col("prev.amount").alias("old_amount"), F.col("row.amount").alias("new_amount")
    )
