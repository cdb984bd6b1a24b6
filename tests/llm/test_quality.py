"""Quality measures against a plain reckoning, and the line rules on made-up lines."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from strata.llm import quality

ODD = [
    None,
    "",
    " \n \t",
    "one two three",
    "a b c d e f g h " * 3,
    "a b c d e f g h x a b c d e f g h",
    "a " * 9,
    "same line.\nsame line.\n\n\nother\nsame line.",
    "wide space \x1c is a word # * $ % & | < >",
    " ".join(str(i) for i in range(30_000)),
    "ten words that stand in a row and come again " * 2_000,
    "same line.\nsame line.\n\n\nother\nsame line.",
]


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {p for i, w in enumerate(windows) if counts[w] > 1 for p in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def measured(df) -> dict:
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *(f"quality.{c}" for c in names)).collect()}


def test_measures_of_odd_texts(spark):
    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert measured(quality.judge(df)) == {i: measures(t) for i, t in enumerate(ODD)}


def test_measures_of_sample_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    assert measured(quality.judge(docs)) == {r.doc_id: measures(r.text) for r in docs.select("doc_id", "text").collect()}


def test_line_rules(spark):
    lines = {
        "A sentence that ends.": True,
        "He said (quietly) \"so it is.\"  ": True,
        "यह एक छोटा वाक्य है।": True,
        "هل هذا صحيح؟": True,
        "Contents": False,
        "a wrapped line of ten words or more has no end": True,
        "Home | News | Sport | Contact us.": False,
        "Please enable JavaScript.": False,
        "x = {1, 2}; #### $$$$ %%%% **** !!!!.": False,
    }
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert dict(df.select("line", quality.line_passes(F.col("line"))).collect()) == lines


def test_failing_lines_go_and_gutted_documents_are_rejected(spark):
    prose = "This is a line of honest prose that says something and then ends."
    menu = "Home | News | Sport | Weather | Travel | Contact"
    rows = [
        (1, "\n".join([menu, prose, "", prose.upper()]), "a", 0),
        (2, "\n".join([prose] + [menu] * 9 + [prose.upper()]), "b", 0),
        (3, None, None, None),
        (None, prose + "\n" + prose.upper(), "c", 0),
        (1, "\n".join([menu, prose, "", prose.upper()]), "a", 0),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality string, n_chars int")
    got = quality.clean_documents(df)
    assert got.dtypes == df.dtypes
    clean = "\n".join([prose, "", prose.upper()])
    assert sorted(got.collect(), key=str) == sorted(
        [(1, clean, "a", len(clean)), (1, clean, "a", len(clean)), (None, prose + "\n" + prose.upper(), "c", 2 * len(prose) + 1)], key=str
    )
    assert quality.clean_documents(df.limit(0)).collect() == []
