"""Edge cases of the line parsers and text functions on small built rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import unicodedata

import pytest

from strata.functions.text import cast_strict, csv_fields, fold_city, is_digits, parse_long, split_fields, strip_quotes
from strata.sources.landing import (
    FLIGHT_HEADER,
    customer_rows,
    dump_quarantine,
    dump_triples,
    flight_quarantine,
    flight_rows,
    trusted_quarantine,
    trusted_triples,
)

T0 = dt.datetime(2025, 3, 1, 8, 0)


def lines_df(spark, lines, drop="f1.csv"):
    rows = [(drop, i + 1, line, T0) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "drop_file string, line_no int, line string, received_at timestamp_ntz")


def test_parse_long_accepts_signs_spaces_and_rejects_others(spark):
    values = ["007", "-1", " 12 ", "+5", "1.5", "1x", "", None, "1e3", "99999999999999999999", "١"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_long("v")).collect()]
    assert got == [7, -1, 12, 5, None, None, None, None, None, None, None]
    minus_only = [r[0] for r in df.select(parse_long("v", allow_plus=False)).collect()]
    assert minus_only[3] is None and minus_only[1] == -1


def test_is_digits_only_plain_ascii_digits(spark):
    values = ["007", "-1", " 12 ", "1.5", "1x", "", None, "12\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(is_digits("v")).collect()] == [True] + [False] * 7


def test_split_keeps_empty_fields_and_ignores_quotes(spark):
    df = spark.createDataFrame([('"a,b",c',), ("a,,b,",)], "v string")
    got = [r[0] for r in df.select(split_fields("v")).collect()]
    assert got == [['"a', 'b"', "c"], ["a", "", "b", ""]]
    unq = [r[0] for r in df.select(strip_quotes(split_fields("v"))).collect()]
    assert unq[0] == ["a", "b", "c"]


@pytest.mark.parametrize(
    "line",
    ['"a,b",c', 'x,"say ""hi""",,z', '"",a', "plain", 'a,"b,c,d",e,"f"', "a,"],
)
def test_csv_fields_agrees_with_python_csv(spark, line):
    expected = [f if f != "" else None for f in next(csv.reader(io.StringIO(line)))]
    got = spark.createDataFrame([(line,)], "v string").select(csv_fields("v")).first()[0]
    assert got == expected


def test_cast_strict_fails_on_bad_text(spark):
    df = spark.createDataFrame([("12",), ("x",)], "v string")
    with pytest.raises(Exception):
        df.select(cast_strict("v", "bigint")).collect()
    assert df.where("v = '12'").select(cast_strict("v", "bigint")).first()[0] == 12


def python_fold(s):
    if s is None:
        return None
    d = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return " ".join(d.lower().split())


def test_fold_city_laws(spark):
    # Made-up place names, spelt several ways.
    names = ["São Paulo", "SAO  PAULO ", "são paulo", " Sao\tPaulo", "Itaú d'Oeste", "ITAU D'OESTE", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    got = [r[0] for r in df.select(fold_city("c")).collect()]
    assert got == [python_fold(n) for n in names]
    assert len(set(got[:4])) == 1 and got[4] == got[5]


def test_flight_rows_and_quarantine(spark):
    good = "2025-01-01,31001,5185,y4p, x2r ,942,-12,1103, -11,67,646,22702"
    lines = [
        FLIGHT_HEADER,
        good + "\r",
        "2025-01-01,31001,5185,Y4P,X2R,942,,1103,NA,67,646,22703",
        "2025-02-30,31001,5185,Y4P,X2R,942,1,1103,5,67,646,22704",
        "2025-1-05,31001,5185,Y4P,X2R,942,1,1103,5,67,646,22705",
        "2025-01-01,31001,5185,Y4P,   ,942,1,1103,5,67,646,22706",
        "2025-01-01,31001,5185,Y4P,X2R,942,1,1103,5,67,646,abc",
        "",
        "2025-01-01,31001,5185,Y4P,X2R,942,1",
        good + ",free text",
        "2025-01-01,31001,5185,Y4P,X2R,942,1,1103,99999999999999999999,67,646,22707",
    ]
    df = lines_df(spark, lines)
    rows = {r["line_no"]: r for r in flight_rows(df).collect()}
    assert sorted(rows) == [2, 3, 11]
    r = rows[2]
    assert (r.origin, r.airport, r.delay, r.departure_delay, r.record_id) == ("Y4P", "X2R", -11, -12, 22702)
    assert rows[3].delay is None and rows[3].departure_delay is None
    assert rows[11].delay is None
    quarantined = sorted(r.line_no for r in flight_quarantine(df).collect())
    assert quarantined == [1, 4, 5, 6, 7, 8, 9, 10]


def test_customer_rows_quote_aware(spark):
    header = '﻿"customer_id","customer_unique_id","customer_zip_code_prefix","customer_city","customer_state"'
    lines = [
        header,
        '"c1","u1",01234,"vila pema, distrito sul",SP\r',
        '"c2","u2","00000",são paulo,',
        "",
        '"c3","u3"',
        '"c4","u4",12345,"a ""quoted"" city",rj',
    ]
    df = lines_df(spark, lines)
    rows = {r.customer_id: r for r in customer_rows(df).collect()}
    assert set(rows) == {"c1", "c2", "c4"}
    assert rows["c1"].city == "vila pema, distrito sul" and rows["c1"].zip_code == "01234"
    assert rows["c2"].state is None and rows["c2"].city == "são paulo"
    assert rows["c4"].city == 'a "quoted" city'
    triples = {r.customer_id: r for r in trusted_triples(df).collect()}
    assert set(triples) == {"c1", "c2", "c4"}
    assert [r.line_no for r in trusted_quarantine(df).collect()] == [5]


def test_dump_lines(spark):
    # Made-up identifiers.
    lines = [
        "['a1', 'b1', '01234']",
        "['a2', 'b2', '5']\r",
        '["a3", "b3", "7"]',
        "('a4', 'b4', '8')",
        "['a5', None, '9']",
        "['a6', 'b6']",
        "['a7', 'b7', '1', '2']",
        "['a8', 'b8', '3'",
        "",
        "['a9', \"b9\", '4']",
    ]
    df = spark.createDataFrame([("d.txt", i + 1, l) for i, l in enumerate(lines)], "drop_file string, line_no int, line string")
    good = {r.customer_id: (r.customer_unique_id, r.zip_code) for r in dump_triples(df).collect()}
    assert good == {"a1": ("b1", "01234"), "a2": ("b2", "5"), "a3": ("b3", "7"), "a9": ("b9", "4")}
    assert sorted(r.line_no for r in dump_quarantine(df).collect()) == [4, 5, 6, 7, 8, 9]


def test_csv_fields_of_any_length_and_empty_first_field(spark):
    from pyspark.sql import functions as F

    from strata.functions.text import csv_fields, csv_line_of

    city = 'rio, "x"' * 15_000
    quoted = city.replace('"', '""')
    lines = {f'"a","u1",01234,"{quoted}",RJ': ["a", "u1", "01234", city, "RJ"], ',"u1",01234,rio,RJ': [None, "u1", "01234", "rio", "RJ"], "": []}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select("line", csv_fields("line").alias("f"), F.col("line").rlike(csv_line_of(5)).alias("ok")).collect()
    assert {r.line: r.f for r in got} == lines
    assert [r.ok for r in got] == [True, True, False]


def test_long_airport_codes_match_at_once(spark):
    from pyspark.sql import functions as F

    from strata.sources.landing import FLIGHT_SHAPE

    line = "2025-03-14,AA,1," + "x " * 2_500 + "," + "y " * 2_500 + ",,,,,,,1"
    df = spark.createDataFrame([(line,), (line + ",13th",)], "line string")
    assert [r[0] for r in df.select(F.col("line").rlike(FLIGHT_SHAPE)).collect()] == [True, False]
