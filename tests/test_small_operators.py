"""Projections, filters and text helpers on built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from strata.functions.text import fill_null_marker, fold_city
from strata.operators.filters import filter_valid_int, filter_well_formed
from strata.operators.projections import drop_key, key_by, key_value_pairs, name_fields, select_positions
from strata.plans.roster import ROSTER_COLUMNS, merge_roster, update_roster


def got(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_select_positions_from_columns_and_from_a_list(spark):
    df = spark.createDataFrame([("a", ["x", "y"]), ("b", ["z"])], "k string, f array<string>")
    assert got(select_positions(df, [1, 0]).select("k")) == [("a",), ("b",)]
    assert got(select_positions(df, [1, 0], "f")) == [("y", "x"), (None, "z")]


def test_key_value_pairs_reads_values_as_integers(spark):
    df = spark.createDataFrame([("a", "5"), ("a", "x"), (None, None)], "k string, v string")
    assert got(key_value_pairs(df, "k", "v")) == sorted([("a", 5), ("a", None), (None, None)], key=str)


def test_keyed_records_unkey_to_the_same_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "id string, n int")
    keyed = key_by(df, "id")
    assert [(r.key, r.value.id, r.value.n) for r in keyed.where("value.n = 2").collect()] == [(None, None, 2)]
    assert got(drop_key(keyed)) == got(df)


def test_name_fields_types_what_fits(spark):
    df = spark.createDataFrame([(["2025-01-02", "7"],), (["soon", "x"],), ([],)], "f array<string>")
    assert got(name_fields(df, "f", "day date, n int")) == sorted([(dt.date(2025, 1, 2), 7), (None, None), (None, None)], key=str)


def test_filters_on_integers_and_field_counts(spark):
    df = spark.createDataFrame([(t, ["a"] * n) for n, t in enumerate(["12", " +3 ", "1.0", "", None, "9" * 30])], "t string, f array<string>")
    assert [r.t for r in filter_valid_int(df, "t").orderBy("t").collect()] == [" +3 ", "12"]
    assert [r.t for r in filter_well_formed(df, "f", 2).collect()] == ["1.0"]


def test_fill_null_marker(spark):
    df = spark.createDataFrame([(1,), (None,)], "n int")
    assert got(df.select(fill_null_marker("n"))) == [("1",), ("NULL",)]


def test_city_key_is_the_same_for_composed_and_decomposed_text(spark):
    names = ["서울 각", "São  Paulo", "힣가", "Ελλάδα", "plain"]
    rows = [(i, unicodedata.normalize(form, name)) for i, name in enumerate(names) for form in ("NFC", "NFD")]
    keys = spark.createDataFrame(rows, "i int, name string").groupBy("i").agg(F.collect_set(fold_city("name")).alias("keys"))
    found = {r.i: r["keys"] for r in keys.collect()}
    for i, name in enumerate(names):
        bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        assert found[i] == [" ".join(bare.lower().split())]


def roster(spark, *rows):
    return spark.createDataFrame([(i, name, pay, "bra", "ops", "01/01/20") for i, name, pay in rows], "emp_id bigint, name string, amount bigint, country string, department string, date_text string")


def test_merging_the_same_rows_twice_changes_nothing(spark, scratch):
    current = roster(spark, (1, "a", 5), (2, "b", None), (3, "c", 5))
    incoming = roster(spark, (1, "a", 5), (2, "b", 6), (4, "d", 1), (4, "d", 1))
    once, counts = merge_roster(current, incoming, f"{scratch}/1")
    assert got(once) == got(incoming)
    assert got(counts) == [("delete", 1), ("insert", 1), ("suprime", 1), ("update", 1)]
    twice, counts = merge_roster(once, incoming, f"{scratch}/2")
    assert got(twice) == got(once)
    assert got(counts) == [("suprime", 3)]


def test_stored_roster_keeps_the_day_of_the_last_change(spark, scratch):
    days = [dt.date(2025, m, 28) for m in (1, 2, 3)]
    rows = [((1, "a", 5), (2, "b", 5), (3, "c", 5)), ((1, "a", 5), (2, "b", 6)), ((1, "a", 5), (2, "b", 6), (3, "c", 5))]
    parts = [roster(spark, *r).withColumn("snap_date", F.lit(d)) for r, d in zip(rows, days, strict=True)]
    staff = parts[0].unionByName(parts[1]).unionByName(parts[2])
    update_roster(staff, f"{scratch}/state", max_snapshots=1)
    for _ in range(2):  # the second call finds nothing to merge
        stored = update_roster(staff, f"{scratch}/state")
        assert stored.columns == [*ROSTER_COLUMNS, "changed_on"]
        assert got(stored.select("emp_id", "changed_on")) == [(1, days[0]), (2, days[1]), (3, days[2])]
