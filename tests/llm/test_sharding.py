"""Shards: differencing by hand and by search, and the promises of a placement."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import sharding


def spread(sizes: list[int], shards: list[int], k: int) -> int:
    total = [0] * k
    for size, shard in zip(sizes, shards, strict=True):
        total[shard] += size
    return max(total) - min(total)


def test_two_way_differencing_by_hand():
    places, total = sharding.difference([[x, 0] for x in (8, 7, 6, 5, 4)])
    assert sorted(total) == [14, 16]
    assert spread([8, 7, 6, 5, 4], [p[0] for p in places], 2) == 2


def test_differencing_is_near_the_best_partition():
    rng = random.Random(5)
    for _ in range(20):
        sizes = [rng.randint(1, 100) for _ in range(8)]
        places, total = sharding.difference([[x, 0, 0] for x in sizes])
        best = min(spread(sizes, list(p), 3) for p in itertools.product(range(3), repeat=8))
        got = spread(sizes, [p[0] for p in places], 3)
        assert got == max(total) - min(total) and got <= best + 25


ODD = [(i, "x" * (i % 97)) for i in range(600)] + [(1000, None), (1001, ""), (1002, "é" * 5000), (5, "x" * 5), (None, "no id"), (None, "no id")]


@pytest.mark.parametrize("fan_in, most", [(1000, 60), (7, 3000)])
def test_groups_are_whole_and_bytes_near_equal(spark, fan_in, most):
    rng = random.Random(1)
    sizes = {i: rng.randint(1, 3000) for i in range(900)}
    df = spark.createDataFrame(list(sizes.items()), "node long, size long")
    got = dict(sharding.group_shards(df, 8, fan_in).collect())
    assert got.keys() == sizes.keys()
    assert spread(list(sizes.values()), [got[i] for i in sizes], 8) <= most


def test_placement(spark):
    df = spark.createDataFrame([(d, t, 1) for d, t in ODD], "doc_id long, text string, shard int")
    rows = sharding.place_documents(df, n_shards=3, rows_per_task=20).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in rows) == sorted(
        (str(d), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in ODD
    )
    slots, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        groups[r.text_crc32, r.size].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == {0, 1, 2}
    assert all(len(s) == 1 for s in groups.values())
    kept = sharding.with_shards(df, 3)
    assert kept.columns == ["doc_id", "text", "shard"] and kept.count() == len(ODD)
    assert kept.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.place_documents(df).collect() == [] and sharding.with_shards(df).collect() == []
