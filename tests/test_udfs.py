"""Each Python operator gives the same rows as its native-expression twin."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions.text import split_fields, strip_trailing_cr
from strata.plans import customers, flights, steps
from strata.sources.landing import dump_triples

from conftest import data_root

ROOT = data_root("sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_map_rows_equals_native_bucket(spark):
    got = steps.map_rows_step(spark, ROOT)
    native = flights.load_flights(spark, ROOT).where(F.col("delay").isNotNull()).select(
        "drop_file", "line_no", "delay", (F.col("delay") - F.pmod("delay", F.lit(15))).alias("bucket")
    )
    assert rows(got) == rows(native)


def test_filter_rows_equals_native_filter(spark):
    got = steps.filter_rows_step(spark, ROOT)
    native = flights.load_flights(spark, ROOT).where(F.col("delay") > 0).select("drop_file", "line_no", "airport", "delay")
    assert rows(got) == rows(native)


def test_flat_map_rows_equals_native_explode(spark):
    got = steps.flat_map_rows_step(spark, ROOT)
    lines = customers.load_customer_lines(spark, ROOT).where(F.col("line_no") != 1)
    text = strip_trailing_cr(F.col("line"))
    native = lines.where(text != "").select(
        "drop_file", "line_no", F.posexplode(split_fields(text)).alias("pos", "field")
    )
    assert rows(got) == rows(native)


def test_map_with_setup_equals_dump_parser(spark):
    got = steps.map_with_setup_step(spark, ROOT)
    native = dump_triples(customers.load_dump_lines(spark, ROOT))
    assert rows(got) == rows(native)
