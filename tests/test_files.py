"""File readers and sinks on files the tests write themselves."""

from __future__ import annotations

import os


from strata.sources.files import read_csv, read_lines, read_lines_skip_header, read_list_literals
from strata.sources.landing import CUSTOMER_SCHEMA
from strata.sources.sinks import format_records, persist_layer, write_text


def write_files(folder: str, contents: dict[str, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_skip_header_drops_only_first_line_of_each_file_across_splits(spark, scratch):
    big = "".join(f"line {i} of big\n" for i in range(20000))
    contents = {
        "a.txt": "head a\r\nfirst\r\n\r\nsecond",
        "b.txt": "﻿head b\n\nx\n",
        "c.txt": "head c\n" + big,
        "d.txt": "only header\n",
    }
    folder = f"{scratch}/texts"
    write_files(folder, contents)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        scan = spark.read.text(folder)
        assert scan.rdd.getNumPartitions() > 2
        got = sorted(r.value for r in read_lines_skip_header(spark, folder).collect())
        everything = sorted(r.value for r in read_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = []
    for text in contents.values():
        lines = text.replace("\r\n", "\n").split("\n")
        if text.endswith("\n"):
            lines = lines[:-1]
        expected += lines[1:]
    assert got == sorted(expected)
    assert len(everything) == len(got) + len(contents)


def test_read_csv_quote_aware(spark, scratch):
    folder = f"{scratch}/csv"
    # Made-up customer rows.
    write_files(folder, {"c.csv": HEADER + '\n"c1","u1",01234,"vila, sul",SP\n"c2","u2","9","a ""b""",rj\n'})
    rows = {r.customer_id: r for r in read_csv(spark, folder, CUSTOMER_SCHEMA).collect()}
    assert rows["c1"].city == "vila, sul" and rows["c1"].zip_code == "01234"
    assert rows["c2"].city == 'a "b"'


HEADER = '"customer_id","customer_unique_id","customer_zip_code_prefix","customer_city","customer_state"'


def test_read_list_literals(spark, scratch):
    folder = f"{scratch}/dumps"
    # Made-up identifiers.
    write_files(folder, {"d.txt": "['a', 'b', '1']\r\n('x', 'y', 'z')\n['c', None, '2']\n[\"d\", 'e', '3']"})
    got = read_list_literals(spark, folder).where("is_good").select("customer_id", "zip_code").collect()
    assert sorted(map(tuple, got)) == [("a", "1"), ("d", "3")]


def test_text_and_layer_round_trips(spark, scratch):
    df = spark.createDataFrame([("a,b", 1, None), ('q"t', 2, 3)], "s string, n bigint, m bigint")
    path = f"{scratch}/out_text"
    write_text(format_records(df, "json"), path)
    back = spark.read.schema("s string, n bigint, m bigint").json(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    csv_lines = sorted(r.value for r in format_records(df, "csv").collect())
    assert csv_lines == ['"a,b",1,', '"q""t",2,3']
    stored = persist_layer(df, f"{scratch}/layer")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
    assert stored.schema == df.schema


def test_command_line_lists_every_job(capsys):
    from strata.__main__ import jobs, main

    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) and any(line.startswith("delay_report ") for line in listed)
    assert all(len(line.split(None, 1)) == 2 for line in listed)
