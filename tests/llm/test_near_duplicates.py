"""Near-duplicate classes against all pairs of made-up texts."""

from __future__ import annotations

import itertools
import random

import pytest

from strata.llm import near_duplicates


def shingles(text: str) -> set:
    w = text.lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def corpus() -> list[tuple]:
    """Groups of edited copies, random texts and odd ones; all invented."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    rows: list = []
    for size, edits in ((2, 1), (3, 2), (40, 3), (25, 8)):
        base = [word() for _ in range(160)]
        for _ in range(size):
            own = base[:]
            for _ in range(rng.randint(0, edits)):
                own[rng.randrange(160)] = word()
            rows.append(" ".join(own))
    rows += [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(60)]
    rows += [None, "", " \n", "two words", "Two  words", "four", rows[0], rows[0].upper()]
    return list(enumerate(rows)) + [(None, rows[0]), (None, "an own text without id"), (5, rows[5])]


def classes(rows: list) -> set:
    """Members of each class, by comparing every pair of texts."""
    texts = sorted({t or "" for _, t in rows})
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        x, y = sets[a], sets[b]
        if label[a] != label[b] and (x == y or x and y and len(x & y) >= 0.8 * len(x | y)):
            label = [label[a] if v == label[b] else v for v in label]
    groups: dict = {}
    for doc, text in rows:
        groups.setdefault(label[texts.index(text or "")], set()).add(doc)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("max_members", [1000, 12])
def test_classes_equal_all_pairs(spark, max_members):
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found: dict = {}
    for r in near_duplicates.near_duplicate_classes(df, max_members).collect():
        found.setdefault(r.class_id, set()).add(r.doc_id)
        assert r.class_id is None or r.class_id <= (r.doc_id if r.doc_id is not None else r.class_id)
    assert {frozenset(g) for g in found.values()} == classes(rows)


@pytest.mark.parametrize("max_members", [1000, 12])
def test_longer_copies_of_a_frequent_text(spark, max_members):
    """Copies make what they share frequent, so only the similarity without weights links a longer copy; all texts are made up."""
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    base = words(160)
    texts = [base] * 400 + [f"{base} {words(rng.randint(31, 38))}" for _ in range(40)] + [words(60) for _ in range(800)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(df, max_members).collect()}
    assert found == {i: 0 if i < 440 else i for i in range(len(texts))}


def test_one_document_of_each_class_stays(spark):
    rows = [(d, t, "x", d) for d, t in corpus()]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string, band long")
    got = near_duplicates.drop_near_duplicates(df)
    assert got.columns == df.columns
    want = [min((d for d in g if d is not None), default=None) for g in classes([r[:2] for r in rows])]
    assert sorted({r.doc_id for r in got.collect()}, key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
