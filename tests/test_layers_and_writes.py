"""Storage layers, month-partitioned rewrites and resumable layer loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import customers, flights, incremental
from strata.sources import versioned

HEADER = '"customer_id","customer_unique_id","customer_zip_code_prefix","customer_city","customer_state"'


def build_customer_lines(spark, root):
    # Made-up customer ids and places.
    files = {
        ("d1.csv", dt.datetime(2025, 1, 1)): [HEADER, '"c1","u1",01000,rio,RJ', '"c2","u2","x1",sp,SP\r', "", '"c3","u3"'],
        ("d2.csv", dt.datetime(2025, 1, 2)): [HEADER, '"c1","u1",02000,"santos, sul",SP', '"c2","u2",03000,sp,SP'],
        ("d3.csv", dt.datetime(2025, 1, 3)): ["﻿" + HEADER, '"c4","u4", 5 ,bh,MG', '"c1","u9",09000,rio,RJ'],
    }
    rows = [(f, i + 1, line, at) for (f, at), lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "drop_file string, line_no int, line string, received_at timestamp_ntz").write.mode(
        "overwrite"
    ).parquet(f"{root}/customer_lines.parquet")
    return rows


def test_layered_load_layers_and_table(spark, scratch):
    rows = build_customer_lines(spark, scratch)
    layers = f"{scratch}/layers"
    refined = customers.run_layered_load(spark, scratch, layers, "refined_layer_check")
    data_lines = sorted((f, n, l) for f, n, l, _ in rows if n != 1)
    for layer in ["transient", "raw"]:
        stored = spark.read.parquet(f"{layers}/{layer}")
        assert sorted(map(tuple, stored.select("drop_file", "line_no", "line").collect())) == data_lines
    trusted = spark.read.parquet(f"{layers}/trusted_all")
    assert trusted.where("kind = 'quarantine'").select("line_no").collect()[0][0] == 5
    assert trusted.where("kind = 'triple'").count() == 6
    got = {r.customer_id: (r.customer_unique_id, r.zip_code) for r in refined.collect()}
    assert got == {"c1": ("u1", 1000), "c2": ("u2", 3000), "c4": ("u4", 5)}
    assert spark.table("refined_layer_check").count() == 3
    customers.run_layered_load(spark, scratch, f"{scratch}/layers2", "refined_layer_check")
    assert spark.table("refined_layer_check").count() == 6


def test_resumable_layers_hold_each_line_once(spark, scratch):
    rows = build_customer_lines(spark, scratch)
    state = f"{scratch}/state"
    incremental.load_customer_layers(spark, scratch, state, files_per_batch=1, max_batches=1)
    refined = incremental.load_customer_layers(spark, scratch, state, files_per_batch=1)
    data_lines = sorted((f, n, l) for f, n, l, _ in rows if n != 1)
    for layer in ["transient", "raw"]:
        stored = incremental.read_state(spark, state, layer, "drop_file string, line_no int, line string")
        assert sorted(map(tuple, stored.select("drop_file", "line_no", "line").collect())) == data_lines
    batch_refined = customers.run_layered_load(spark, scratch, f"{scratch}/once", "refined_resume_check")
    assert sorted(map(tuple, refined.collect())) == sorted(map(tuple, batch_refined.collect()))


def test_month_partitions_replace_only_written_months(spark, scratch):
    lines = [
        ("f.csv", 1, "2025-01-05,1,10,AAA,BBB,900,0,1000,5,60,500,1", dt.datetime(2025, 1, 6)),
        ("f.csv", 2, "2025-02-05,1,10,AAA,BBB,900,0,1000,7,60,500,2", dt.datetime(2025, 2, 6)),
    ]
    df = spark.createDataFrame(lines, "drop_file string, line_no int, line string, received_at timestamp_ntz")
    path = f"{scratch}/by_month"
    first = flights.write_flights_by_month(flights.flight_rows(df), path)
    assert first.count() == 2
    fix = df.where("line_no = 2").withColumn("line", F.regexp_replace("line", ",7,", ",9,"))
    again = flights.write_flights_by_month(flights.flight_rows(fix), path)
    got = {r.record_id: (r.delay, str(r.month)) for r in again.collect()}
    assert got == {1: (5, "2025-01-01"), 2: (9, "2025-02-01")}


def test_current_table_upsert_is_idempotent_and_batch_independent(spark, scratch):
    from strata.sources.landing import customer_rows

    build_customer_lines(spark, scratch)
    rows = customer_rows(customers.load_customer_lines(spark, scratch))
    table = f"{scratch}/current"
    once = sorted(map(tuple, customers.upsert_current_table(rows, table).collect()))
    twice = sorted(map(tuple, customers.upsert_current_table(rows, table).collect()))
    assert once == twice
    split = f"{scratch}/current_split"
    customers.upsert_current_table(rows.where("drop_file = 'd3.csv'"), split)
    customers.upsert_current_table(rows.where("drop_file <> 'd3.csv'"), split)
    assert sorted(map(tuple, customers.upsert_current_table(rows.limit(0), split).collect())) == once
    got = {r[0]: (r[2], r[3]) for r in once}
    assert got == {"c1": (9000, "rio"), "c2": (3000, "sp"), "c4": (5, "bh")}


def test_a_retry_replaces_its_own_batch_alone(spark, scratch):
    table, schema = f"{scratch}/batches", "k int, v int"
    assert versioned.last_batch(versioned.read_batches(spark, table, schema)) == 0
    versioned.write_batch(spark.createDataFrame([], schema), table, 1)
    assert versioned.read_batches(spark, table, schema).count() == 0
    for n, v in [(1, 1), (2, 2), (2, 3), (3, 4)]:
        versioned.write_batch(spark.createDataFrame([(0, v), (n, v)], schema), table, n)
    stored = versioned.read_batches(spark, table, schema)
    assert sorted(map(tuple, stored.collect())) == [(0, 1, 1), (0, 3, 2), (0, 4, 3), (1, 1, 1), (2, 3, 2), (3, 4, 3)]
    assert versioned.last_batch(stored) == 3
