"""Recurring lines and copied sentences against a plain count of templates."""

from __future__ import annotations

import os
import re
from collections import defaultdict

from strata.llm import line_templates


def expected(rows: list, min_docs: int = 3) -> dict:
    """Text and dropped lines of each document (id and text), with ids in order and none last."""
    docs = sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0))
    holders = defaultdict(list)
    for doc in docs:
        lines = (doc[1] or "").split("\n")
        for t in {t for line in lines for t in line_templates.templates(line)} | {(t,) for line in lines for _, t in line_templates.passages(line)}:
            holders[t].append(doc)
    out = {}
    for doc in docs:

        def gone(line, doc=doc):
            found = line_templates.templates(line)
            first = any(len(holders[t]) > 1 and holders[t][0] == doc for t in found[:1])
            return not first and any(len(holders[t]) >= min_docs and holders[t][0] != doc for t in found)

        lines = (doc[1] or "").split("\n")
        kept = []
        for line in (x for x in lines if not gone(x)):
            copied = {i for i, t in line_templates.passages(line) if holders[(t,)][0] != doc}
            rest = "".join(x for i, x in enumerate(re.split(r"(?<=[.!?] )", line)) if i not in copied).rstrip(" ")
            kept += [line] if not copied else [rest] if rest else []
        out[doc] = (doc[1] and "\n".join(kept), len(lines) - len(kept))
    return out


#: Made-up lines in the manner of forum and license boilerplate.
ROWS = [
    *[(i, f"own line number {'abcdefgh'[i]} of this text here\nPosted by user{i} on day {i} at noon\nend") for i in range(6)],
    *[(10 + i, "All of the words in this long notice are the same for everyone who reads it, dear " + n + ", and that will not ever change again") for i, n in enumerate(["Ann", "Bob", "Cy"])],
    (20, None),
    (21, ""),
    (22, "a b\na b\na b c d e\na b c d e\na b c d e"),
    (23, "word " * 40_000),
    (None, "Posted by nobody0 on day 77 at noon"),
    (1, "own line number b of this text here\nPosted by user1 on day 1 at noon\nend"),
]


def test_made_up_lines(spark):
    df = spark.createDataFrame([(d, t, 0) for d, t in ROWS], "doc_id long, text string, line int").repartition(4)
    want = expected(ROWS)
    assert [want[r][1] for r in ROWS[:2]] == [0, 2] and want[ROWS[7]][1] == 1
    got = line_templates.drop_recurring_lines(df)
    assert got.columns == ["doc_id", "text", "line", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_dropped) for r in got.collect()), key=str) == sorted(((r[0], *want[r]) for r in ROWS), key=str)
    assert line_templates.drop_recurring_lines(df.limit(0)).collect() == []


def test_short_lines_that_recur(spark):
    """Made-up pages with a short notice and short lines of their own."""
    rows = [(i, f"{'abcd'[i]} own\nAll rights reserved.\nPage {i}\n{i}") for i in range(4)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [rows[0][1], "b own\n1", "c own\n2", "d own\n3"]


def test_one_copy_stays_of_every_line(spark):
    """Made-up notices: an earlier document has a line with one segment of a line that three others share."""
    shared = "a b c one two three four five six seven eight nine ten"
    rows = [(1, "a b c one two three four five other words stand right here"), *((i, f"{shared}\n{'xyz'[i - 2]} {i}") for i in (2, 3, 4))]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_dropped for r in got] == [0, 0, 1, 1]


def test_passage_copied_into_another_line(spark):
    """Two made-up documents share a passage that starts in mid-line in one of them."""
    passage = "The old mill by the river was closed in the spring of that year. Nobody knew why. Its wheel still turned whenever the water was high enough."
    rows = [(1, f"{passage}\nfirst"), (2, f"We read this today. {passage} What do you think?\nsecond")]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.n_dropped) for r in got] == [(rows[0][1], 0), ("We read this today. What do you think?\nsecond", 0)]


def test_sample_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    want = expected(rows)
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.document_line_dedup(spark, root).collect()}
    assert got == {r[0]: v for r, v in want.items()}
    assert 0 < sum(n for _, n in got.values())
