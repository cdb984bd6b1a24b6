"""Operators on built rows, with properties over generated inputs."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.records import first_element, flatten_struct
from strata.operators.aggregates import all_digits, dedup_by_key, distinct_rows, index_by_key
from strata.operators.changes import classify_changes, upsert_by_key
from strata.operators.combine import cogroup, union_all
from strata.operators.projections import drop_positions
from strata.sources.sinks import append_table
from strata.plans.flights import DELAY_REPORT_SCHEMA

ROW = "k bigint, name string, amount bigint"
slow = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
rows_strategy = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-2, 2))), max_size=12
)


def test_cogroup_keeps_every_row_and_gives_empty_lists(spark):
    a = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (None, "n", None)], ROW)
    b = spark.createDataFrame([(2, None, None)], ROW)
    c = spark.createDataFrame([(1, "y", 3)], ROW)
    got = {r.k: r for r in cogroup({"a": a, "b": b, "c": c}, ["k"]).collect()}
    assert len(got[1].a) == 2 and got[1].b == [] and len(got[1].c) == 1
    assert got[None].a[0].name == "n"
    assert got[2].b[0].name is None and got[2].a == []


def test_change_labels(spark):
    # Incoming first, current second: a key missing from incoming is a delete.
    inc = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "x", 1), (3, "q", 1), (3, "q", 1), (5, "n", None)], ROW)
    cur = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "x", 2), (3, "q", 1), (4, "z", 1), (5, "n", None)], ROW)
    got = {r.k: r.change for r in classify_changes(inc, cur, ["k"]).collect()}
    assert got == {1: "suprime", 2: "update", 3: "update", 4: "delete", 5: "suprime"}


@slow
@given(inc=rows_strategy, cur=rows_strategy)
def test_change_properties(spark, inc, cur):
    a = spark.createDataFrame(inc, ROW)
    b = spark.createDataFrame(cur, ROW)
    fwd = {r.k: r.change for r in classify_changes(a, b, ["k"]).collect()}
    back = {r.k: r.change for r in classify_changes(b, a, ["k"]).collect()}
    swap = {"insert": "delete", "delete": "insert", "update": "update", "suprime": "suprime"}
    assert back == {k: swap[v] for k, v in fwd.items()}
    assert all(v == "suprime" for v in (r.change for r in classify_changes(a, a, ["k"]).collect()))


@slow
@given(rows=rows_strategy)
def test_dedup_is_idempotent_and_partition_independent(spark, rows):
    df = spark.createDataFrame([(k, n, a, i) for i, (k, n, a) in enumerate(rows)], ROW + ", seq bigint")
    cols = df.columns

    def run(frame):
        return sorted(map(tuple, dedup_by_key(frame, "k", ["seq"]).select(*cols).collect()), key=str)

    firsts = {}
    for i, (k, n, a) in enumerate(rows):
        firsts.setdefault(k, (k, n, a, i))
    expected = sorted(firsts.values(), key=str)
    once = run(df)
    assert once == expected
    assert run(dedup_by_key(df, "k", ["seq"]).select(*cols)) == expected
    assert run(df.repartition(5)) == expected


@slow
@given(cur=rows_strategy, inc=rows_strategy)
def test_upsert_is_idempotent(spark, cur, inc):
    c = spark.createDataFrame(cur, ROW)
    i = spark.createDataFrame(inc, ROW)
    once = upsert_by_key(c, i, ["k"])
    assert sorted(map(str, once.collect())) == sorted(map(str, upsert_by_key(once, i, ["k"]).collect()))


def test_index_by_key_last_wins(spark):
    df = spark.createDataFrame([("a", "1", 1), ("a", "2", 3), ("a", "3", 2), ("b", "9", 1)], "key string, v string, seq int")
    got = {r.key: r.v for r in index_by_key(df, "key", ["seq"]).collect()}
    assert got == {"a": "2", "b": "9"}


def test_all_digits_on_empty_and_bad(spark):
    empty = spark.createDataFrame([], "z string")
    assert tuple(all_digits(empty, "z").first()) == (True, 0)
    bad = spark.createDataFrame([("007",), ("1x",), (None,), ("",)], "z string")
    assert tuple(all_digits(bad, "z").first()) == (False, 3)


def test_distinct_and_union(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,)], "v string")
    assert distinct_rows(a).count() == 2
    assert union_all(a, a, a).count() == 9


def test_flatten_struct_and_collisions(spark):
    df = spark.sql("SELECT named_struct('b', named_struct('c', 1, 'd', array(1, 2))) AS a, 5 AS e")
    flat = flatten_struct(df)
    assert flat.columns == ["a_b_c", "a_b_d", "e"] and flat.first()["a_b_d"] == [1, 2]
    clash = spark.sql("SELECT named_struct('b', 1) AS a, 2 AS a_b")
    with pytest.raises(ValueError):
        flatten_struct(clash)


def test_first_element_strict_and_lenient(spark):
    df = spark.sql("SELECT array() AS x UNION ALL SELECT array(7) AS x").select(F.col("x").cast("array<int>"))
    with pytest.raises(Exception):
        first_element(df, ["x"]).collect()
    assert sorted(r.x for r in first_element(df, ["x"], lenient=True).collect() if r.x is not None) == [7]


def test_drop_positions_raises_on_short_rows(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert drop_positions(df, [1]).columns == ["a", "c"]
    with pytest.raises(IndexError):
        drop_positions(df, [3, 4])


def test_append_table_checks_schema_and_appends(spark):
    ok = spark.createDataFrame([("A", 1, 2)], DELAY_REPORT_SCHEMA)
    append_table(ok, "t_append_check", DELAY_REPORT_SCHEMA)
    append_table(ok, "t_append_check", DELAY_REPORT_SCHEMA)
    assert spark.table("t_append_check").count() == 2
    misspelt = ok.withColumnRenamed("delay_total", "delay_totl")
    with pytest.raises(ValueError):
        append_table(misspelt, "t_append_check", DELAY_REPORT_SCHEMA)
    wrong_type = ok.withColumn("delay_count", F.col("delay_count").cast("int"))
    with pytest.raises(ValueError):
        append_table(wrong_type, "t_append_check", DELAY_REPORT_SCHEMA)
    assert spark.table("t_append_check").count() == 2


versions_rows = st.lists(
    st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 5), st.sampled_from(["a", "b", None])), min_size=1, max_size=25
)


@slow
@given(rows=versions_rows)
def test_delivery_versions_match_a_sequential_scan(spark, rows):
    import datetime as dt

    from strata.operators.sequences import delivery_versions

    data = [
        (key, v, dt.datetime(2025, 1, 1) + dt.timedelta(days=f), f"file{f}", i)
        for i, (key, f, v) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, "k string, v string, received_at timestamp_ntz, drop_file string, line_no int")
    got = sorted(
        (r.k, r.version, r.valid_from, r.valid_to, r.v) for r in delivery_versions(df, "k", ["v"]).collect()
    )
    expected = []
    for key in {d[0] for d in data}:
        seq = sorted((d for d in data if d[0] == key), key=lambda d: (d[2], d[3], d[4]))
        starts = [d for n, d in enumerate(seq) if n == 0 or seq[n - 1][1] != d[1]]
        for n, d in enumerate(starts):
            nxt = starts[n + 1][2] if n + 1 < len(starts) else None
            expected.append((key, n + 1, d[2], nxt, d[1]))
    assert got == sorted(expected)


def test_join_small_broadcasts_only_under_the_bound(spark):
    from strata.operators.combine import join_small

    big = spark.range(1000).withColumn("k", F.col("id") % 7)
    small = spark.range(7).withColumnRenamed("id", "k").withColumn("w", F.col("k") * 10)
    under = join_small(big, small, "k")
    over = join_small(big, small, "k", max_rows=3)
    assert "BroadcastHashJoin" in under._jdf.queryExecution().sparkPlan().toString()
    assert sorted(map(tuple, under.collect())) == sorted(map(tuple, over.collect()))
    assert under.count() == 1000


def test_materialize_keeps_schema_of_empty_tables(spark):
    from strata.session import materialize

    empty = spark.createDataFrame([], "a string, b array<struct<x:bigint>>")
    stored = materialize(empty)
    assert stored.schema == empty.schema and stored.count() == 0


def test_components_on_a_long_chain_and_separate_pieces(spark):
    from strata.plans.network import connected_components

    # Made-up codes: a 40-node chain in scrambled order, a pair, and a self-loop.
    chain = [f"N{(i * 7) % 40:02d}" for i in range(40)]
    pairs = list(zip(chain, chain[1:])) + [("ZA", "ZB"), ("ZZ", "ZZ")]
    edges = spark.createDataFrame([(a, b, 1) for a, b in pairs], "src string, dst string, weight bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{c: "N00" for c in chain}, "ZA": "ZA", "ZB": "ZA", "ZZ": "ZZ"}


def test_hop_distances_on_a_directed_chain(spark):
    from strata.plans.network import hop_distances

    # Made-up codes: a directed chain, a back edge and an unreachable node.
    names = [f"H{i:02d}" for i in range(25)]
    pairs = list(zip(names, names[1:])) + [("H10", "H03"), ("XX", "H00")]
    edges = spark.createDataFrame([(a, b, 1) for a, b in pairs], "src string, dst string, weight bigint")
    source = spark.createDataFrame([("H00",)], "node string")
    got = {r.node: r.hops for r in hop_distances(edges, source).collect()}
    assert got == {n: i for i, n in enumerate(names)}
