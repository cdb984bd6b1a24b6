"""The corpus pipeline over the sample documents and over an empty table."""

from __future__ import annotations

import os

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_takes_effect(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = before = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        after = pipeline.materialize(stage(spark, docs, root))
        assert after.columns == before.columns
        assert 0 < after.count() < docs.count(), name
        docs = after
    done = pipeline.STAGES[-1][1](spark, docs, root)
    assert done.columns == [*before.columns, "shard"] and done.count() == docs.count()
    assert pipeline.run(spark, root).count() == docs.count()


def test_empty_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        docs = pipeline.materialize(stage(spark, docs, root))
        assert docs.count() == 0
