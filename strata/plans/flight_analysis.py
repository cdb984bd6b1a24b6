"""Flights seen together: delays that knock on, routes at their busiest, predictions, and flights recovered from damaged lines."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import strip_trailing_cr
from strata.operators.combine import small_side
from strata.operators.timelines import busiest_moment, latest_before
from strata.operators.user_aggregates import aggregate_rows
from strata.plans.flights import flights_latest_of, load_flight_lines, load_flights
from strata.session import materialize, new_work_path
from strata.sources.landing import FLIGHT_FIELDS, FLIGHT_HEADER, FLIGHT_ROW_COLUMNS, flight_rows, parse_flight_lines

#: The first fields of a flight line, which tell a flight even where the rest is damaged.
FLIGHT_KEY = FLIGHT_FIELDS[:6]


def valid_hhmm(time: Column) -> Column:
    """Whether an integer reads as hours and minutes, 0 to 2359."""
    return F.coalesce(time.between(0, 2359) & (time % 100 < 60), F.lit(False))


def moment(date: Column, time: Column) -> Column:
    """The timestamp (without time zone) of a date and an integer of hours and minutes."""
    seconds = F.floor(time / 100) * 3600 + time % 100 * 60
    return date.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def delay_knock_on_of(latest: DataFrame) -> DataFrame:
    """Per airport, whether departures run late more often when the airline's last arrival there was late.

    ``latest`` has one row per flight. The feeder of a departure is the last other flight of its airline that landed
    at its origin on the day of departure and not after it. Of the departures with a feeder,
    ``after_late`` follow a late one; ``late_after_late`` and ``late_after_on_time`` left late themselves.
    """
    timed = latest.where(" and ".join(f"{c} is not null" for c in ("airline_id", "departure_time", "departure_delay", "arrival_time", "delay")))
    leaves = timed.select("airline_id", F.col("origin").alias("at_airport"), F.col("flight_date").alias("day"), F.col("departure_time").alias("time"), "record_id", "departure_delay")
    lands = F.date_add("flight_date", (F.col("arrival_time") < F.col("departure_time")).cast("int"))
    arrives = timed.select("airline_id", F.col("airport").alias("at_airport"), lands.alias("day"), F.col("arrival_time").alias("time"), "record_id", "delay")
    fed = latest_before(leaves, arrives, ["airline_id", "at_airport", "day"], "time", "record_id").where("event is not null")
    after_late, late = F.col("event.delay") > 0, F.col("departure_delay") > 0
    return fed.groupBy(F.col("at_airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(after_late).alias("after_late"),
        F.count_if(after_late & late).alias("late_after_late"),
        F.count_if(~after_late & late).alias("late_after_on_time"),
    )


def delay_knock_on(spark: SparkSession, root: str) -> DataFrame:
    """:func:`delay_knock_on_of` over the current flights of ``<root>/flight_lines.parquet``."""
    return delay_knock_on_of(flights_latest_of(load_flights(spark, root)))


def route_air_peak_of(latest: DataFrame) -> DataFrame:
    """Per route, its flights, the most in the air at the same time, and when that was first reached."""
    flown = latest.where((F.col("air_time") > 0) & valid_hhmm(F.col("departure_time")))
    leaves = moment(F.col("flight_date"), F.col("departure_time"))
    peak = busiest_moment(flown, ["origin", "airport"], leaves, leaves + F.make_dt_interval(mins=F.col("air_time")))
    return peak.select("origin", "airport", F.col("intervals").alias("flights"), F.col("most").alias("max_in_air"), F.col("at").alias("peak_at"))


def route_air_peak(spark: SparkSession, root: str) -> DataFrame:
    """:func:`route_air_peak_of` over the current flights of ``<root>/flight_lines.parquet``."""
    return route_air_peak_of(flights_latest_of(load_flights(spark, root)))


def fit_delay_model(flights: DataFrame, path: str) -> None:
    """Learn arrival delay from what is known at departure, and save the model to ``path``.

    The fit is linear in the departure delay, with another slope for late departures, as
    time lost is made up differently from time gained.
    """
    steps = [
        SQLTransformer(statement="SELECT *, double(departure_delay) AS _delay, double(greatest(departure_delay, 0)) AS _late FROM __THIS__"),
        VectorAssembler(inputCols=["_delay", "_late"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="delay", predictionCol="predicted_delay"),
    ]
    Pipeline(stages=steps).fit(flights.select("departure_delay", F.col("delay").cast("double"))).write().save(path)


def predict_delays(flights: DataFrame, path: str) -> DataFrame:
    """``flights`` with the ``predicted_delay`` that the model saved in ``path`` gives them; reads their ``departure_delay``."""
    return PipelineModel.load(path).transform(flights).drop("_delay", "_late", "_features")


def delay_prediction_of(latest: DataFrame, path: str, cut_off: str = "2025-10-01") -> DataFrame:
    """Predicted arrival delay of every flight from ``cut_off`` on, learned from the flights before it.

    The model is saved to ``path`` and read back. Without earlier flights there is nothing to learn from, and no output.
    """
    timed = materialize(latest.where("delay is not null and departure_delay is not null"), "timed-flights")
    earlier = timed.where(F.col("flight_date") < F.lit(cut_off).cast("date"))
    later = timed.where(F.col("flight_date") >= F.lit(cut_off).cast("date"))
    columns = ["record_id", "flight_date", "airport", "delay"]
    if earlier.isEmpty():
        return later.select(*columns, F.lit(0.0).alias("predicted_delay")).limit(0)
    fit_delay_model(earlier, path)
    return predict_delays(later.select(*columns, "departure_delay"), path).select(*columns, "predicted_delay")


def delay_prediction(spark: SparkSession, root: str) -> DataFrame:
    """:func:`delay_prediction_of` over the current flights of ``<root>/flight_lines.parquet``."""
    return delay_prediction_of(flights_latest_of(load_flights(spark, root)), new_work_path(spark, "delay-model"))


def damaged_lines(lines: DataFrame) -> DataFrame:
    """Lines that are no flight rows, neither blank nor a header, with the fields that could be read."""
    text = strip_trailing_cr(F.col("line"))
    return parse_flight_lines(lines).where(~F.col("is_flight") & ~text.isin("", FLIGHT_HEADER)).drop("is_flight")


def readable_key() -> Column:
    """Whether all fields of FLIGHT_KEY are present and could be read."""
    readable = (F.col("origin") != "") & (F.col("airport") != "")
    for name in FLIGHT_KEY:
        readable = readable & F.col(name).isNotNull()
    return F.coalesce(readable, F.lit(False))


def recover_quarantined(lines: DataFrame, recovered: str) -> DataFrame:
    """What became of every damaged line: ``drop_file, line_no, outcome, record_id``.

    A line with more than 12 fields whose first 12 make a flight row is ``recovered``, and that row stored in the table
    ``recovered``. One whose first 6 fields equal those of a flight row is ``redelivered`` (the
    smallest ``record_id`` of these rows), any other ``lost``.
    """
    damaged = materialize(damaged_lines(lines).select("drop_file", "line_no", "received_at", "line", *FLIGHT_KEY), "damaged-lines")
    text = strip_trailing_cr(F.col("line"))
    first = F.substring_index(text, ",", len(FLIGHT_FIELDS))
    longer = damaged.where(F.length(first) < F.length(text)).select("drop_file", "line_no", "received_at", first.alias("line"))
    flight_rows(longer).write.parquet(recovered)
    saved = lines.sparkSession.read.parquet(recovered).select(*FLIGHT_ROW_COLUMNS)
    sought = small_side(damaged.where(readable_key()).select(*FLIGHT_KEY).distinct())
    again = flight_rows(lines).join(sought, FLIGHT_KEY, "left_semi").groupBy(*FLIGHT_KEY).agg(F.min("record_id").alias("_again"))
    own = saved.select("drop_file", "line_no", F.col("record_id").alias("_own"))
    found = damaged.join(small_side(own), ["drop_file", "line_no"], "left").join(small_side(again), FLIGHT_KEY, "left")
    outcome = F.when(F.col("_own").isNotNull(), "recovered").when(F.col("_again").isNotNull(), "redelivered").otherwise("lost")
    return found.select("drop_file", "line_no", outcome.alias("outcome"), F.coalesce("_own", "_again").alias("record_id"))


def quarantine_recovery(spark: SparkSession, root: str) -> DataFrame:
    """:func:`recover_quarantined` over ``<root>/flight_lines.parquet``."""
    return recover_quarantined(load_flight_lines(spark, root), new_work_path(spark, "recovered-flights"))


class DelayConcentration:
    """Count and total of delays, and how few flights cause half of the total; its state counts flights by delay."""

    def add(self, state: Counter | None, rows: pd.DataFrame) -> Counter:
        return self.merge(state or Counter(), Counter(rows["delay"].tolist()))

    def merge(self, a: Counter, b: Counter) -> Counter:
        return a + b

    def finish(self, state: Counter) -> tuple[int, int, int]:
        total = sum(delay * n for delay, n in state.items())
        few, reached = 0, 0
        for delay, n in sorted(state.items(), reverse=True):
            needed = min(n, -(-(total - 2 * reached) // (2 * delay)))
            few, reached = few + needed, reached + needed * delay
            if 2 * reached >= total:
                break
        return sum(state.values()), total, few


def delay_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per airport, its late arrivals, their total delay, and the fewest flights that cause half of it."""
    late = load_flights(spark, root).where("delay > 0").select("airport", "delay")
    return aggregate_rows(late, ["airport"], DelayConcentration(), "delay_count bigint, delay_total bigint, half_count bigint")
