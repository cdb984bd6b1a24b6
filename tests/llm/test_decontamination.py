"""Contamination against a plain search for every window."""

from __future__ import annotations

import hashlib
import os
import re

from strata.llm import decontamination


def words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(docs: list, items: list) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if got := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= got
        ids = sorted(str(x) for x in found if x is not None)
        out[doc] = (len(w), len(hit), tuple(ids), bool(hit) and 20 * len(hit) >= len(w))
    return out


def got(df) -> dict:
    return {r.doc_id: (r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in df.collect()}


LONG = " ".join(f"w{i}" for i in range(40))
ITEMS = [(1, LONG), (2, " ".join(LONG.upper().split()[:13])), (10, "Short Él item"), (11, "one"), (12, None), (13, ""), (None, "no id here at all now"), (1, LONG), (14, "a b c d e f g h i j k l")]
DOCS = [
    (1, " ".join(f"W{i}" for i in range(5, 18))),
    (2, " ".join(f"w{i}" for i in range(5, 17))),
    (3, "a short Él, ITEM. x short él item"),
    (4, "a short él item"),
    (5, "Short ÉL item"),
    (6, None),
    (7, "?! "),
    (8, "one " * 30 + "two " * 700),
    (9, "no id here - at all now"),
    (10, ("filler " * 50_000) + LONG),
    (11, "z a b c d e f g h i j k l m"),
    (None, LONG),
    (1, " ".join(f"W{i}" for i in range(5, 18))),
]


def test_odd_items_and_documents(spark):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in DOCS], "doc_id long, text string, key string, found int")
    items = spark.createDataFrame([(i, t, 1) for i, t in ITEMS], "item_id long, text string, length int")
    want = expected(DOCS, ITEMS)
    assert got(decontamination.contamination(docs, items)) == want
    clean = decontamination.remove_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(d) for d, _ in DOCS if not want[d][3])


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert got(decontamination.contamination(docs, items.limit(0))) == expected(DOCS, [])
    assert decontamination.contamination(docs.limit(0), items).collect() == []


def test_sample_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    read = lambda t: [tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").selectExpr("*").select(*("doc_id", "text") if t == "documents" else ("item_id", "text")).collect()]
    want = expected(read("documents"), read("benchmark"))
    rows = decontamination.document_contamination(spark, root).collect()
    assert len(rows) == len(want) and any(r.contaminated for r in rows)
    for r in rows:
        n, hit, ids, bad = want[r.doc_id]
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, hit, len(ids), digest, bad)


def test_case_of_letters_that_depends_on_what_follows(spark):
    """Sixteen made-up Greek words in capitals that end in a sigma, divided by spaces in the item and by dots in the text."""
    greek = [f"{a}{b}ΟΣ" for a in "ΑΒΓΔ" for b in "ΚΛΜΝ"]
    docs = spark.createDataFrame([(1, ".".join(greek))], "doc_id long, text string")
    items = spark.createDataFrame([("i", " ".join(greek))], "item_id string, text string")
    assert got(decontamination.contamination(docs, items)) == {1: (16, 16, ("i",), True)}
