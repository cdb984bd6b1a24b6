"""Removed passages against a count of every window of every text."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from strata.llm import repeated_passages


def expected(texts: list[str | None], window: int) -> list[tuple]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    spans = lambda w: [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
    count = Counter(s for w in split for s in spans(w))
    out = []
    for text, words in zip(texts, split, strict=True):
        gone = {k for i, s in enumerate(spans(words)) if count[s] > 1 for k in range(i, i + window)}
        out.append((text if text is None else " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def test_cover_reaches_every_difference():
    period, cover = repeated_passages.PERIOD, repeated_passages.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(("seed", "window"), [(1, 35), (2, 35), (3, 21), (4, 50)])
def test_made_up_texts_with_copied_passages(spark, seed, window):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)] + ["é", "日本", "W1", "w1.", "\x1c", "\xa0"]
    passages = [rng.choices(words, k=rng.randint(window - 3, window + 60)) for _ in range(25)]
    texts: list = [None, "", " ", "\n\n", "a " * (window + 3), " ".join(passages[0]), " ".join(passages[0]), " ".join(passages[1][:window]), " ".join(passages[1][-window:])]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 5)):
            p = rng.choice(passages)
            cut = sorted(rng.choices(range(len(p) + 1), k=2)) if rng.random() < 0.6 else [0, len(p)]
            parts += rng.choices(words, k=rng.randint(0, 40)) + p[slice(*cut)]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in parts))
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)] + [(None, texts[9], "x", 5), (10, texts[10], "x", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, hash string, n_words int").repartition(4)
    got = repeated_passages.remove_repeated(df, window)
    assert got.columns == ["doc_id", "text", "hash", "n_words", "n_removed"]
    want = [(r[0], t, "x", n, gone) for r, (t, n, gone) in zip(rows, expected([r[1] for r in rows], window), strict=True)]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(want, key=str)
    assert 0 < sum(r[-1] for r in want) < sum(r[-2] for r in want)
    assert repeated_passages.remove_repeated(df.limit(0)).collect() == []


def test_long_text_that_repeats_itself(spark):
    text = " ".join(str(i % 30_000) for i in range(60_100))
    got = repeated_passages.remove_repeated(spark.createDataFrame([(1, text), (2, "x" * 100_000)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed) for r in got] == [(60_100, 60_100), (1, 0)]


def test_sample_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.document_passage_dedup(spark, root).collect()}
    want = expected([r.text for r in rows], 35)
    assert got == {r.doc_id: (n, gone, hashlib.sha256((t or "").encode()).hexdigest()) for r, (t, n, gone) in zip(rows, want, strict=True)}
    assert sum(w[2] for w in want) > 0


def test_words_are_hashed_in_bounded_memory():
    text = " ".join(str(i * 7919) for i in range(400_000))
    texts = pa.array([text, "7919", "x" * 600_000 + " 7919"])
    tracemalloc.start()
    words = repeated_passages._Words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * texts.nbytes
    assert words.n.tolist() == [400_000, 1, 2]
    assert words.hash[1] == words.hash[400_000] == words.hash[-1]
    assert len(set(words.hash.tolist())) == 400_001
