"""Streams over files that arrive in several runs, against plain loops over the whole table."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import GroupedData

from strata.plans import flight_analysis
from strata.sources.landing import flight_rows
from strata.streaming import deliveries

SCHEMA = "drop_file string, line_no int, line string, received_at timestamp_ntz"
DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def lines():
    """Made-up files of 150 days: few flights, sent again and again, some cut or with a field too many."""
    rng = random.Random(6)
    out = []
    for n in range(40):
        at = datetime(2025, 1, 1) + DAY * 30 * (n // 8) + timedelta(hours=rng.choice([0, 0, 6, 24, 48, 240]) + n % 8)
        for i in range(1, 12):
            k = rng.randint(1, 9)
            line = f"2025-01-0{k % 3 + 1},7,{k},AAA,{'BC'[k % 2]}BB,{800 + k},1,{rng.choice([815, 30, 900, 2400])},{rng.choice([2, 2, 9, -4, ''])},50,300,{k}"
            out.append((f"file-{n:02}", i, rng.choice([line] * 5 + [",".join(line.split(",")[:7]), line + ",x"]), at))
    return sorted(out, key=lambda r: (r[3], r[0], r[1]))


def arrive(spark, lines: list, folder: str, run, cuts: int):
    """Let the lines arrive in ``cuts`` runs, each of files whole and in order; the last run's result."""
    moments = sorted({r[3] for r in lines})
    for i in range(cuts):
        part = set(moments[len(moments) * i // cuts : len(moments) * (i + 1) // cuts])
        spark.createDataFrame([r for r in lines if r[3] in part], SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/run={i}")
        result = run(spark, f"{folder}/landing/*", f"{folder}/state")
    return [tuple(r) for r in result.collect()]


@pytest.mark.parametrize("cuts", [1, 4])
def test_copies_pass_once_in_thirty_days(spark, lines, scratch, cuts):
    last, want = {}, []
    for r in flight_rows(spark.createDataFrame(lines, SCHEMA)).orderBy("received_at", "drop_file", "line_no").collect():
        if r[3:] not in last or r.received_at - last[r[3:]] > 30 * DAY:
            want.append(tuple(r))
        last[r[3:]] = r.received_at
    got = arrive(spark, lines, scratch, deliveries.stream_without_copies, cuts)
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len(set(r[3:] for r in want)) < len(want) < len(lines) / 2


def test_deliveries_are_remembered_for_thirty_days_without_python_tasks(spark, lines, scratch, monkeypatch):
    def refuse(*_):
        raise AssertionError("rows of a batch are gathered in Python")

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", refuse)
    arrive(spark, lines, scratch, deliveries.stream_without_copies, 4)
    kept = spark.read.parquet(f"{scratch}/state/feed").where("kind = 'remembered' and batch = 1")
    recent = flight_rows(spark.createDataFrame([r for r in lines if r[3] >= lines[-1][3] - 30 * DAY], SCHEMA))
    last = recent.groupBy(*recent.columns[3:]).agg({"received_at": "max"}).collect()
    assert sorted(r.received_at for r in kept.collect()) == sorted(r[-1] for r in last)


@pytest.mark.parametrize("cuts", [1, 4])
def test_damaged_lines_find_their_first_redelivery(spark, lines, scratch, cuts):
    df = spark.createDataFrame(lines, SCHEMA)
    rows, want = flight_rows(df).collect(), []
    for d in flight_analysis.damaged_lines(df).where(flight_analysis.readable_key()).collect():
        same = [r for r in rows if all(r[c] == d[c] for c in flight_analysis.FLIGHT_KEY) and timedelta() < r.received_at - d.received_at <= 30 * DAY]
        first = min(same, key=lambda r: (r.received_at, r.drop_file, r.line_no), default=None)
        want.append((d.drop_file, d.line_no, d.received_at, first and first.received_at, first and first.record_id))
    got = arrive(spark, lines, scratch, deliveries.stream_redeliveries, cuts)
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[3] is None for r in want} == {True, False}


@pytest.mark.parametrize("cuts", [1, 3])
def test_waves_do_not_depend_on_how_files_arrive(spark, lines, scratch, cuts):
    by_airport = defaultdict(set)
    for r in flight_rows(spark.createDataFrame(lines, SCHEMA)).collect():
        if (r.delay or 0) > 0 and r.arrival_time != 2400:
            hours, minutes = divmod(r.arrival_time, 100)
            at = datetime.combine(r.flight_date, datetime.min.time()) + DAY * (r.arrival_time < r.departure_time) + timedelta(hours=hours, minutes=minutes)
            by_airport[r.airport].add((at, r.record_id, r.delay))
    want = []
    for airport, landings in by_airport.items():
        waves: list = []
        for landing in sorted(landings):
            if not waves or landing[0] - waves[-1][-1][0] > timedelta(minutes=30):
                waves.append([])
            waves[-1].append(landing)
        want += [(airport, w[0][0], w[-1][0], len({x[1] for x in w}), max(x[2] for x in w)) for w in waves]
    shuffled = [(*r[:3], datetime(2025, 1, 1) + DAY * (int(r[0][-2:]) * 7 % 5)) for r in lines]
    assert sorted(arrive(spark, shuffled, scratch, deliveries.stream_waves, cuts)) == sorted(want)
