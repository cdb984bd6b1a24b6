"""Raking against its margins, and sampled tokens against the target shares."""

from __future__ import annotations

import os

import numpy as np
import pytest

from strata.llm import mixing


def test_raking_meets_consistent_margins():
    tokens = np.array([100.0, 300, 50, 550, 200, 100])
    rows, cols = np.array([0, 0, 1, 1, 2, 2]), np.array([0, 1, 0, 1, 0, 1])
    targets = [np.array([200.0, 220, 180]), np.array([250.0, 350])]
    p = mixing.rake(tokens, [rows, cols], targets)
    assert p.max() <= 1
    assert np.bincount(rows, p * tokens) == pytest.approx(targets[0], rel=1e-4)
    assert np.bincount(cols, p * tokens) == pytest.approx(targets[1], rel=1e-4)


def tables(seed: int, n: int, reachable: bool):
    """Random cells of three margins, with targets that some probabilities meet, or lifted ones that may ask for too much."""
    rng = np.random.default_rng(seed)
    for _ in range(n):
        shape = rng.integers(2, 7, 3)
        margins = [m.ravel() for m in np.indices(shape)]
        tokens = np.exp(rng.normal(0, 2.5, len(margins[0]))) * (rng.random(len(margins[0])) < 0.8) + 1e-9
        if reachable:
            p = np.minimum(1, np.exp(rng.normal(-0.5, 1, len(tokens))))
            yield tokens, margins, [np.bincount(m, tokens * p) for m in margins]
        else:
            lifted = [np.bincount(m, tokens) ** 0.7 for m in margins]
            yield tokens, margins, [x / x.sum() * 0.7 * tokens.sum() for x in lifted]


def test_raking_meets_random_reachable_margins():
    for tokens, margins, targets in tables(1, 150, reachable=True):
        p = mixing.rake(tokens, margins, targets)
        assert ((p >= 0) & (p <= 1)).all()
        for margin, target in zip(margins, targets, strict=True):
            assert np.abs(np.bincount(margin, tokens * p) - target).sum() <= 1e-6 * tokens.sum()


def test_raking_ends_where_margins_cannot_be_met():
    p = mixing.rake(np.array([10.0, 1000]), [np.array([0, 1])], [np.array([500.0, 500])])
    assert p == pytest.approx([1.0, 0.5])
    p = mixing.rake(np.array([10.0, 10]), [np.array([0, 1]), np.array([0, 1])], [np.array([2.0, 8]), np.array([6.0, 4])])
    assert ((p >= 0) & (p <= 1)).all()
    assert mixing.rake(np.zeros(0), [np.zeros(0, int)], [np.zeros(0)]).size == 0
    for tokens, margins, targets in tables(2, 5, reachable=False):
        p = mixing.rake(tokens, margins, targets)
        assert ((p > 0) & (p <= 1)).all()


def test_raking_in_spark_equals_raking_in_memory(spark):
    # Tokens are a product of their margins, so that one round meets targets that fill no cell.
    tokens, rows, cols = np.array([100.0, 300, 50, 150, 200, 600]), np.array([0, 0, 1, 1, 2, 2]), np.array([0, 1, 0, 1, 0, 1])
    targets = [np.array([300.0, 100, 300]), np.array([140.0, 560])]
    want = mixing.rake(tokens, [rows, cols], targets)
    values = [None, "b", "c"]
    cells = spark.createDataFrame([(values[r], int(c), float(t)) for r, c, t in zip(rows, cols, tokens, strict=True)], "source string, topic int, tokens double")
    wanted = {"source": spark.createDataFrame(list(zip(values, targets[0].tolist(), strict=True)), "source string, target double"), "topic": spark.createDataFrame(list(enumerate(targets[1].tolist())), "topic int, target double")}
    got = {(r.source, r.topic): r.probability for r in mixing.rake_stored(cells, wanted, 0.5).collect()}
    assert [got[values[r], c] for r, c in zip(rows, cols, strict=True)] == pytest.approx(want.tolist(), abs=1e-5)


def test_sampled_tokens_have_the_target_shares(spark):
    docs = spark.range(12_000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'small', 'large') as source", "if(id % 5 = 0, null, 'en') as lang", "concat_ws(' ', 'a', 'word', id % 91, 'again', id % 7) as text"
    )
    targets = {"source": {"small": 0.5, "large": 0.5}, "lang": {None: 0.3, "en": 0.7}}
    rows = mixing.mix(docs, 0.5, targets).toPandas()
    assert len(rows) == 12_000 and rows.probability.between(0, 1).all()
    kept = rows[rows.sampled].groupby("source").n_tokens.sum() / rows.n_tokens.sum()
    assert kept.to_dict() == pytest.approx({"small": 0.25, "large": 0.25}, abs=0.02)
    assert rows[rows.sampled & rows.lang.isna()].n_tokens.sum() / rows.n_tokens.sum() == pytest.approx(0.15, abs=0.02)


def test_odd_rows_and_other_columns(spark):
    rows = [(1, None, "s", "en", 1), (2, "", None, None, 1), (None, "one two", "s", "fr", 1), (3, "one two", "s", "fr", 1), (3, "one two", "s", "fr", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic int")
    got = mixing.mix(df)
    assert got.count() == 5 and sorted(r.n_tokens for r in got.collect()) == [0, 0, 2, 2, 2]
    assert mixing.sample_mixture(df).columns == df.columns
    assert mixing.mix(df.limit(0)).collect() == []


def test_sample_documents(spark):
    got = mixing.document_mixture(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).toPandas()
    assert len(got) == 1000 and got.topic.nunique() > 3
    assert got[got.sampled].n_tokens.sum() / got.n_tokens.sum() == pytest.approx(0.7, abs=0.1)
