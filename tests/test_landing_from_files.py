"""Delivered text files become landing rows with exact lines and line numbers."""

from __future__ import annotations

import datetime as dt
import os

from strata.plans import flights
from strata.sources.files import load_landing, read_csv

ROWS = "drop_file string, line_no int, line string, received_at timestamp_ntz"


def write(folder: str, name: str, content: str) -> None:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write(content)


def test_line_numbers_hold_across_file_splits(spark, scratch):
    """Odd names and lines, all made up; a file is cut into splits of a few hundred bytes."""
    folder, landed = f"{scratch}/in", dt.datetime(2025, 3, 1, 6)
    texts = {
        "a b/day+1/x%.csv": [f"row {i} é" + "\r" * (i % 2) for i in range(400)],
        "a b/blank.csv": ["", "  ", "x" * 5000, "", "last"],
        "one.csv": ["2025-03-05,1,100,AAA,BBB,900,0,1000,7,60,500,1"],
    }
    for name, lines in texts.items():
        write(folder, name, "".join(f"{line}\n" for line in lines))
    rows = [(name, landed) for name in texts]
    spark.createDataFrame(rows, "drop_file string, received_at timestamp_ntz").write.parquet(f"{folder}/_landed")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        loaded = load_landing(spark, folder, f"{scratch}/root/flight_lines.parquet")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = [(name, i + 1, line, landed) for name, lines in texts.items() for i, line in enumerate(lines)]
    assert sorted(map(tuple, loaded.collect())) == sorted(expected)
    assert [tuple(r) for r in flights.delay_report(spark, f"{scratch}/root").collect()] == [("BBB", 1, 7)]


def test_files_without_a_recorded_landing_time_use_their_own(spark, scratch):
    write(f"{scratch}/in", "a.csv", "x\ny")
    os.utime(f"{scratch}/in/a.csv", (1_700_000_000, 1_700_000_000))
    got = load_landing(spark, f"{scratch}/in", f"{scratch}/out")
    at = dt.datetime.fromtimestamp(1_700_000_000, dt.UTC).replace(tzinfo=None)
    assert sorted(map(tuple, got.collect())) == [("a.csv", 1, "x", at), ("a.csv", 2, "y", at)]


def test_csv_lines_that_do_not_fit_are_told_apart(spark, scratch):
    write(f"{scratch}/in", "a.csv", 'id,city\n1,"rio, centro"\n2\n')
    got = read_csv(spark, f"{scratch}/in", "id int, city string").collect()
    assert sorted(map(tuple, got)) == [(1, "rio, centro", None), (2, None, "2")]
