"""File-by-file and streaming loads: stops, replays and restarts apply each file once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.plans import flights, incremental
from strata.sources import versioned
from strata.sources.landing import flight_quarantine
from strata.streaming import customers as stream_customers
from strata.streaming import flights as stream_flights


def flight_line(day: int, airport: str, delay: str, record: int) -> str:
    return f"2025-03-{day:02d},31001,100,AAA,{airport},900,0,1000,{delay},60,500,{record}"


def build_flight_lines(spark, root: str) -> None:
    rows = []
    for f in range(6):
        received = dt.datetime(2025, 3, 10 + f, 6, 0)
        lines = [flight_line(5 + f, "X1" if i % 2 else "Y2", str(i - 1), f * 10 + i) for i in range(5)]
        if f % 2:
            lines = ["flight_date,airline_id,flight_number,origin,airport,departure_time,departure_delay,arrival_time,delay,air_time,distance,record_id"] + lines
        lines.append("")
        rows += [(f"drop/f{f}.csv", i + 1, line, received) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "drop_file string, line_no int, line string, received_at timestamp_ntz")
    df.write.mode("overwrite").parquet(f"{root}/flight_lines.parquet")


def report(df):
    return sorted(map(tuple, df.select("airport", "delay_count", "delay_total").collect()))


def test_incremental_report_survives_a_stop_and_a_replayed_batch(spark, scratch):
    build_flight_lines(spark, scratch)
    expected = report(flights.delay_report_of(flights.load_flights(spark, scratch)))
    state = f"{scratch}/state"
    incremental.update_delay_report(spark, scratch, state, files_per_batch=2, max_batches=1)
    # A run that wrote batch 2 but stopped before committing it: its output is
    # replaced by the retry and never read before that.
    lines = spark.read.parquet(f"{scratch}/flight_lines.parquet")
    ledger = incremental.read_ledger(spark, state)
    files = incremental.next_files(incremental.delivered_files(lines), ledger, 2)
    stale = flights.delay_report_of(flights.flight_rows(lines)).select("airport", "delay_count", "delay_total")
    before = report(incremental.read_report(spark, state))
    versioned.write_batch(stale, f"{state}/report", 2)
    assert report(incremental.read_report(spark, state)) == before != expected
    got = incremental.update_delay_report(spark, scratch, state, files_per_batch=2)
    assert report(got) == expected
    again = incremental.update_delay_report(spark, scratch, state, files_per_batch=2)
    assert report(again) == expected
    assert incremental.read_ledger(spark, state).count() == 6
    assert sorted(r.drop_file for r in files.collect()) == ["drop/f2.csv", "drop/f3.csv"]


def test_backlog_is_one_batch_however_many_files_wait(spark, scratch):
    build_flight_lines(spark, scratch)
    lines = spark.read.parquet(f"{scratch}/flight_lines.parquet")
    applied = []
    assert incremental.run_batches(spark, lines, f"{scratch}/state", lambda n, part: applied.append(part.count())) == 1
    assert applied == [lines.count()]
    assert incremental.run_batches(spark, lines, f"{scratch}/state", lambda n, part: applied.append(0)) == 0


def test_output_of_a_stopped_batch_is_not_read(spark, scratch):
    build_flight_lines(spark, scratch)
    state = f"{scratch}/state"
    incremental.upsert_flights(spark, scratch, state, files_per_batch=1, max_batches=3)
    whole = flights.load_flights(spark, scratch)
    versioned.write_batch(flights.flights_latest_of(whole).withColumn("delay", F.lit(-1).cast("bigint")), f"{state}/flights", 4)
    for files in (3, 5):
        got = incremental.upsert_flights(spark, scratch, state, files_per_batch=1, max_batches=files - 3)
        exp = flights.flights_latest_of(whole.where(F.col("drop_file") < f"drop/f{files}"))
        assert sorted(map(str, got.collect())) == sorted(map(str, exp.select(*got.columns).collect()))


def test_flights_upsert_matches_latest_after_restart(spark, scratch):
    build_flight_lines(spark, scratch)
    state = f"{scratch}/state"
    incremental.upsert_flights(spark, scratch, state, files_per_batch=1, max_batches=3)
    got = incremental.upsert_flights(spark, scratch, state, files_per_batch=1)
    exp = flights.flights_latest_of(flights.load_flights(spark, scratch))
    assert sorted(map(str, got.collect())) == sorted(map(str, exp.select(*got.columns).collect()))


def write_wave(spark, lines_rows, landing: str, wave: int) -> None:
    df = spark.createDataFrame(lines_rows, "drop_file string, line_no int, line string, received_at timestamp_ntz")
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/wave={wave}")
    for name in os.listdir(f"{landing}/wave={wave}"):
        if name.endswith(".parquet"):
            t = 1_700_000_000 + wave * 100
            os.utime(f"{landing}/wave={wave}/{name}", (t, t))


def test_stream_report_restarts_without_loss_or_repeat(spark, scratch):
    build_flight_lines(spark, scratch)
    lines = spark.read.parquet(f"{scratch}/flight_lines.parquet")
    rows = [tuple(r) for r in lines.select("drop_file", "line_no", "line", "received_at").collect()]
    first = [r for r in rows if r[0] < "drop/f3"]
    second = [r for r in rows if r[0] >= "drop/f3"]
    landing = f"{scratch}/landing"
    state = f"{scratch}/stream"
    write_wave(spark, first, landing, 0)
    partial = stream_flights.stream_delay_report(spark, f"{landing}/*", state)
    assert report(partial) == report(flights.delay_report_of(flights.flight_rows(lines.where(F.col("drop_file") < "drop/f3"))))
    write_wave(spark, second, landing, 1)
    full = stream_flights.stream_delay_report(spark, f"{landing}/*", state)
    assert report(full) == report(flights.delay_report_of(flights.flight_rows(lines)))
    # Running again with nothing new changes nothing.
    assert report(stream_flights.stream_delay_report(spark, f"{landing}/*", state)) == report(full)
    quarantined = spark.read.parquet(f"{state}/quarantine").count()
    assert quarantined == flight_quarantine(lines).count()


def test_watermarked_daily_stream_leaves_out_late_rows(spark, scratch):
    day = dt.datetime(2025, 3, 10)
    rows = [
        ("a.csv", 1, flight_line(9, "X1", "5", 1), day),
        ("a.csv", 2, flight_line(9, "X1", "7", 2), day),
        ("b.csv", 1, flight_line(9, "X1", "11", 3), day + dt.timedelta(days=1, hours=23)),
        ("c.csv", 1, flight_line(9, "X1", "13", 4), day + dt.timedelta(days=2)),
        ("c.csv", 2, flight_line(11, "X1", "17", 5), day + dt.timedelta(days=2)),
    ]
    landing = f"{scratch}/landing"
    write_wave(spark, rows[:2], landing, 0)
    write_wave(spark, rows[2:3], landing, 1)
    write_wave(spark, rows[3:], landing, 2)
    state = f"{scratch}/stream"
    got = stream_flights.stream_daily_delays(spark, f"{landing}/*", state, files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2025, 3, 9), "X1", 3, 23),
        (dt.date(2025, 3, 11), "X1", 1, 17),
    ]
    late = {r.flight_date: r.late_rows for r in stream_flights.late_counts(spark, state).collect()}
    assert late == {dt.date(2025, 3, 9): 1}


def test_customer_stream_upserts_latest(spark, scratch):
    header = '"customer_id","customer_unique_id","customer_zip_code_prefix","customer_city","customer_state"'
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    wave0 = [("d1.csv", 1, header, t1), ("d1.csv", 2, '"c1","u1",01000,rio,RJ', t1), ("d1.csv", 3, '"c2","u2",x1,sp,SP', t1)]
    wave1 = [("d2.csv", 1, header, t2), ("d2.csv", 2, '"c1","u1",02000,"santos, sul",SP', t2), ("d2.csv", 3, '"c3"', t2)]
    landing = f"{scratch}/landing"
    state = f"{scratch}/stream"
    write_wave(spark, wave0, landing, 0)
    stream_customers.stream_customers(spark, f"{landing}/*", state)
    write_wave(spark, wave1, landing, 1)
    got = {r.customer_id: (r.zip_code, r.city) for r in stream_customers.stream_customers(spark, f"{landing}/*", state).collect()}
    assert got == {"c1": (2000, "santos, sul")}
    assert [r.line_no for r in spark.read.parquet(f"{state}/quarantine").collect()] == [3]


def test_flight_ingest_stream_matches_batch_parse(spark, scratch):
    build_flight_lines(spark, scratch)
    lines = spark.read.parquet(f"{scratch}/flight_lines.parquet")
    rows = [tuple(r) for r in lines.select("drop_file", "line_no", "line", "received_at").collect()]
    landing = f"{scratch}/landing"
    write_wave(spark, [r for r in rows if r[0] < "drop/f2"], landing, 0)
    stream_flights.ingest_flight_stream(spark, f"{landing}/*", f"{scratch}/ckpt", f"{scratch}/out")
    write_wave(spark, [r for r in rows if r[0] >= "drop/f2"], landing, 1)
    stream_flights.ingest_flight_stream(spark, f"{landing}/*", f"{scratch}/ckpt", f"{scratch}/out")
    got = stream_flights.read_ingested_flights(spark, f"{scratch}/out")
    expected = flights.flight_rows(lines)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect()))
    quarantined = stream_flights.read_ingested_quarantine(spark, f"{scratch}/out").count()
    assert quarantined == flight_quarantine(lines).count()


def test_flight_dated_ahead_drops_no_rows_that_are_on_time(spark, scratch):
    """The same totals, whether files arrive one by one or all at once. The flights are invented."""
    import glob
    import os
    import shutil
    from datetime import datetime, timedelta

    from strata.streaming.flights import stream_daily_delays

    line = lambda day, n: f"{day},AA,1,AAA,BBB,900,0,1000,{n},60,100,{n}"
    for k, (day, received) in enumerate([("2025-06-01", 10), ("2025-03-11", 12), ("2025-03-12", 13), ("2025-06-01", 14), ("2025-03-01", 15)]):
        at = datetime(2025, 3, received, 12)
        df = spark.createDataFrame([(f"f{k}.csv", 1, line(day, k + 1), at)], "drop_file string, line_no int, line string, received_at timestamp_ntz")
        df.coalesce(1).write.parquet(f"{scratch}/files/{k}")
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        (part,) = glob.glob(f"{scratch}/files/{k}/part-*.parquet")
        shutil.copy(part, f"{scratch}/landing/{k}.parquet")
        when = (at + timedelta(seconds=k)).timestamp()
        os.utime(f"{scratch}/landing/{k}.parquet", (when, when))
    results = []
    for per_batch in (1, 100):
        got = stream_daily_delays(spark, f"{scratch}/landing", f"{scratch}/state-{per_batch}", files_per_trigger=per_batch)
        results.append(sorted((str(r.flight_date), r.delay_count, r.delay_total) for r in got.collect()))
    assert results[0] == results[1] == [("2025-03-11", 1, 2), ("2025-03-12", 1, 3), ("2025-06-01", 2, 5)]
