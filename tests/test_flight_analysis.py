"""Flights seen together, against plain loops over all pairs of flights."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from conftest import data_root

from strata.operators.timelines import busiest_moment
from strata.operators.user_aggregates import aggregate_rows
from strata.plans import flight_analysis, flights

COLUMNS = "flight_date date, airline_id long, origin string, airport string, departure_time int, departure_delay long, arrival_time int, delay long, air_time long, record_id long"


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented flights with many equal times, round trips to one airport, times that are none, and nulls."""
    rng = random.Random(4)
    maybe = lambda v: None if rng.random() < 0.05 else v
    time = lambda: rng.choice([0, 30, 800, 815, 900, 1200, 2330, 2359, 2400, 1275])
    rows = [
        (date(2025, 9, 29) + timedelta(rng.randint(0, 4)), maybe(rng.randint(1, 2)), rng.choice("AB"), rng.choice("ABC"), maybe(time()), maybe(rng.randint(-5, 9)), maybe(time()), maybe(rng.randint(-9, 9)), maybe(rng.choice([-1, 0, 15, 45, 60, 1500])), i)
        for i in range(700)
    ]
    return spark.createDataFrame(rows, COLUMNS)


def knock_on(rows: list) -> dict:
    need = ("airline_id", "departure_time", "departure_delay", "arrival_time", "delay")
    rows = [r for r in rows if all(r[c] is not None for c in need)]
    landed = defaultdict(list)
    for r in rows:
        landed[r.airline_id, r.airport, r.flight_date + timedelta(r.arrival_time < r.departure_time)].append(r)
    out = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        before = [f for f in landed[r.airline_id, r.origin, r.flight_date] if f.arrival_time <= r.departure_time and f.record_id != r.record_id]
        if before:
            after_late = max(before, key=lambda f: (f.arrival_time, f.record_id)).delay > 0
            late = r.departure_delay > 0
            for k, hit in enumerate((True, after_late, after_late and late, late and not after_late)):
                out[r.origin][k] += hit
    return {k: tuple(v) for k, v in out.items()}


def air_peak(rows: list) -> dict:
    routes = defaultdict(list)
    for r in rows:
        t = r.departure_time
        if (r.air_time or 0) > 0 and t is not None and 0 <= t < 2400 and t % 100 < 60:
            start = datetime.combine(r.flight_date, datetime.min.time()) + timedelta(hours=t // 100, minutes=t % 100)
            routes[r.origin, r.airport].append((start, start + timedelta(minutes=r.air_time)))
    out = {}
    for route, spans in routes.items():
        held = {at: sum(a <= at < b for a, b in spans) for at, _ in spans}
        most = max(held.values())
        out[route] = (len(spans), most, min(at for at, n in held.items() if n == most))
    return out


@pytest.mark.parametrize("sample", [False, True])
def test_knock_on_and_air_peak(spark, made_up, sample):
    latest = flights.flights_latest(spark, data_root("sf0.001")) if sample else made_up
    rows = latest.collect()
    assert {r[0]: tuple(r)[1:] for r in flight_analysis.delay_knock_on_of(latest).collect()} == knock_on(rows)
    assert {(r[0], r[1]): tuple(r)[2:] for r in flight_analysis.route_air_peak_of(latest).collect()} == air_peak(rows)
    assert flight_analysis.delay_knock_on_of(latest.limit(0)).collect() == []
    assert flight_analysis.route_air_peak_of(latest.limit(0)).collect() == []


def test_intervals_that_meet_or_last_for_days(spark):
    at = lambda day, hour: datetime(2025, 1, day, hour)
    rows = [(None, at(1, 1), at(4, 1)), (None, at(2, 5), at(2, 6)), (None, at(2, 6), at(3, 1)), (None, at(3, 1), at(3, 2)), ("b", at(1, 1), at(1, 1)), ("b", at(1, 2), at(1, 3))]
    spans = spark.createDataFrame(rows, "k string, a timestamp_ntz, b timestamp_ntz")
    got = busiest_moment(spans, ["k"], spans["a"], spans["b"]).collect()
    assert sorted(map(tuple, got), key=str) == [("b", 1, 1, at(1, 2)), (None, 4, 2, at(2, 5))]


def test_predictions_are_near_the_best_line_and_see_no_later_delay(spark, scratch):
    latest = flights.flights_latest(spark, data_root("sf0.01")).cache()
    got = {r.record_id: r for r in flight_analysis.delay_prediction_of(latest, f"{scratch}/model").collect()}
    timed = latest.where("delay is not null and departure_delay is not null").collect()
    old = [r for r in timed if r.flight_date < date(2025, 10, 1)]
    new = [r for r in timed if r.flight_date >= date(2025, 10, 1)]
    assert set(got) == {r.record_id for r in new} and all(r.predicted_delay is not None for r in got.values())
    slope, height = np.polyfit([r.departure_delay for r in old], [r.delay for r in old], 1)
    error = lambda f: np.sqrt(np.mean([(f(r) - r.delay) ** 2 for r in new]))
    assert error(lambda r: got[r.record_id].predicted_delay) <= 1.05 * error(lambda r: slope * r.departure_delay + height)
    changed = latest.selectExpr("* except (delay)", "if(flight_date < '2025-10-01', delay, 7 - delay) as delay")
    again = {r.record_id: r.predicted_delay for r in flight_analysis.delay_prediction_of(changed, f"{scratch}/other").collect()}
    assert again == pytest.approx({k: r.predicted_delay for k, r in got.items()})
    assert flight_analysis.delay_prediction_of(latest.where("flight_date >= '2025-10-01'"), f"{scratch}/none").collect() == []


def test_recovered_redelivered_and_lost_lines(spark, scratch):
    """Made-up files with damaged lines of each kind."""
    good = "2025-01-0{},7,12,AAA,BBB,800,1,900,2,50,300,{}"
    lines = [good.format(1, 11), good.format(2, 12) + ",note, more\r", good.format(1, 99)[:34], good.format(3, 1)[:34], "", "flight_date", good.format(1, "x"), good.format(2, 5) + ",", good.format(1, 10), good.format(4, "") + ",9"]
    rows = [("f", i, line, datetime(2025, 1, 9)) for i, line in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "drop_file string, line_no int, line string, received_at timestamp_ntz")
    got = sorted(tuple(r)[1:] for r in flight_analysis.recover_quarantined(df, f"{scratch}/saved").collect())
    assert got == [(2, "recovered", 12), (3, "redelivered", 10), (4, "lost", None), (6, "lost", None), (7, "redelivered", 10), (8, "recovered", 5), (10, "lost", None)]
    assert {r.record_id for r in spark.read.parquet(f"{scratch}/saved").collect()} == {12, 5}


def test_concentration_equals_the_report_and_a_sorted_walk(spark):
    root = data_root("sf0.001")
    got = {r.airport: tuple(r)[1:] for r in flight_analysis.delay_concentration(spark, root).collect()}
    late = defaultdict(list)
    for r in flights.load_flights(spark, root).where("delay > 0").collect():
        late[r.airport].append(r.delay)
    for airport, delays in late.items():
        sums = np.cumsum(sorted(delays, reverse=True))
        assert got.pop(airport) == (len(delays), sums[-1], 1 + int(np.argmax(2 * sums >= sums[-1])))
    assert not got


def test_user_aggregate_equals_the_built_in_one(spark):
    class Total:
        """Sum and count of a column, as a user would write them."""

        def add(self, state, rows):
            return self.merge(state or (0, 0), (int(rows["v"].sum()), len(rows)))

        def merge(self, a, b):
            return a[0] + b[0], a[1] + b[1]

        def finish(self, state):
            return state

    df = spark.range(20_000, numPartitions=9).selectExpr("if(id % 3 = 0, null, 'hot') as k", "date_add(date'2025-01-01', int(id % 2)) as d", "id as v")
    got = aggregate_rows(df, ["k", "d"], Total(), "total bigint, n bigint").collect()
    want = df.groupBy("k", "d").agg({"v": "sum", "*": "count"}).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((r.k, r.d, r["sum(v)"], r["count(1)"]) for r in want), key=str)
    assert aggregate_rows(df.limit(0), ["k"], Total(), "total bigint, n bigint").collect() == []
