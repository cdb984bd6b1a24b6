"""Operators on events along a time line: the latest earlier event, and intervals that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.combine import small_side


def latest_before(rows: DataFrame, events: DataFrame, keys: list[str], at: str, tie: str) -> DataFrame:
    """As-of join: each row of ``rows`` with the latest of ``events`` that is not after it, as a struct ``event``.

    Both sides have the ``keys``, the time ``at`` and an id ``tie`` that is unique within a side; of
    events at the same time the one with the largest id counts. An event never matches the row with its
    own id, as when both are one record. Rows without an event have a null. Both
    sides are sorted once together by key and time, so no pairs are built; a key's rows
    share a task, so a key should hold a bounded stretch of time, such as a day.
    """
    event = F.struct(*(F.col(c) for c in events.columns))
    row = F.struct(*(F.col(c) for c in rows.columns))
    left = rows.select(*keys, F.col(at).alias("_at"), F.col(tie).alias("_tie"), F.lit(1).alias("_side"), row.alias("_row"))
    right = events.select(*keys, F.col(at).alias("_at"), F.col(tie).alias("_tie"), F.lit(0).alias("_side"), event.alias("_event"))
    both = left.unionByName(right, allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy("_at", "_side", "_tie")
    earlier = F.last("_event", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    both = both.withColumn("_earlier", earlier)
    # An event knows the one before it, for rows whose latest event is themselves.
    known = F.when(F.col("_side") == 0, F.struct("_event", F.col("_earlier").alias("_next")))
    both = both.withColumn("_known", F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    own = F.col(f"_known._event.{tie}") == F.col("_tie")
    return both.where("_side = 1").select("_row.*", F.when(own, F.col("_known._next")).otherwise(F.col("_known._event")).alias("event"))


def busiest_moment(intervals: DataFrame, keys: list[str], start: Column, end: Column) -> DataFrame:
    """Per key, how many intervals there are (``intervals``), the most that overlap (``most``), and when they first do (``at``).

    ``start`` and ``end`` are timestamps without time zone; an interval does not cover its end. Starts and ends are
    added up along time, first per day and then within each day, so that a key with very many intervals is spread over
    tasks by day, and no pairs are built. Intervals that do not end after their start are left out.
    """
    spans = intervals.select(*keys, start.alias("_start"), end.alias("_end")).where("_end > _start")
    change = F.inline(F.array(F.struct(F.col("_start").alias("at"), F.lit(1).alias("_n"), F.lit(1).alias("_new")), F.struct(F.col("_end").alias("at"), F.lit(-1).alias("_n"), F.lit(0).alias("_new"))))
    moments = spans.select(*keys, change).groupBy(*keys, "at").agg(F.sum("_n").alias("_n"), F.sum("_new").alias("_new"))
    moments = moments.withColumn("_day", F.to_date("at"))
    days = moments.groupBy(*keys, "_day").agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = small_side(days.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_day").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    same = F.col("_day") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = Window.partitionBy(*keys, "_day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("_sum", F.sum("_n").over(within)).join(before, same)
    held = running.select(*keys, "at", "_new", (F.col("_sum") + F.col("_before")).alias("_held"))
    top = held.groupBy(*keys, "_held").agg(F.min("at").alias("at"), F.sum("_new").alias("_new"))
    return top.groupBy(*keys).agg(F.sum("_new").alias("intervals"), F.max("_held").alias("most"), F.max_by("at", "_held").alias("at"))
