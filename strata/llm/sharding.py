"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Documents with equal text are one indivisible group. Differencing repeatedly takes
the two partial partitions whose shards differ most and adds them in opposite
order, the largest shard of one to the smallest of the other. Groups are dealt into
buckets that are differenced in parallel; each leaves one partial partition, and
those are differenced in turn until one is left.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.combine import small_side
from strata.session import materialize, read_table

#: Partial partitions that are differenced in one task.
FAN_IN = 1000


def difference(parts: list[list[int]]) -> tuple[list[list[int]], list[int]]:
    """Combine partial partitions (bytes of each shard) by largest differencing.

    Returns, for each of them, the shard of the result that each of its shards
    goes to, and the bytes of the result's shards. Ties go by order.
    """
    k = len(parts[0])
    held = list(parts)
    heap = [(min(p) - max(p), i) for i, p in enumerate(parts)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        falling = sorted(range(k), key=held[a].__getitem__, reverse=True)
        rising = sorted(range(k), key=held[b].__getitem__)
        both = [held[a][i] + held[b][j] for i, j in zip(falling, rising, strict=True)]
        heapq.heappush(heap, (min(both) - max(both), len(held)))
        held.append(both)
        merges.append((a, falling, b, rising))
    place = {len(held) - 1: list(range(k))}
    for at in reversed(range(len(merges))):
        shards = place.pop(len(parts) + at)
        a, falling, b, rising = merges[at]
        for part, order in ((a, falling), (b, rising)):
            place[part] = [s for _, s in sorted(zip(order, shards, strict=True))]
    return [place[i] for i in range(len(parts))], held[-1]


def _difference_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
    """One row per partial partition with its places, and one (without places) for their sum."""
    bucket = bucket.sort_values("node")
    places, total = difference([[int(x) for x in p] for p in bucket["bytes"]])
    parent = bucket["parent"].iloc[0]
    rows = [(n, parent, p, None) for n, p in zip(bucket["node"], places, strict=True)]
    return pd.DataFrame([*rows, (parent, None, None, total)], columns=["node", "parent", "places", "bytes"]).astype(
        {"node": "int64", "parent": "Int64"}
    )


def group_shards(groups: DataFrame, n_shards: int, fan_in: int = FAN_IN) -> DataFrame:
    """``node, shard`` for groups ``node, size``: distinct bigint keys and their bytes."""
    rest = F.array_repeat(F.lit(0).cast("bigint"), n_shards - 1)
    level = materialize(groups.select("node", F.concat(F.array(F.col("size").cast("bigint")), rest).alias("bytes")), "groups")
    levels, n = [], level.count()
    while not levels or n > 1:
        n = -(-n // fan_in)
        dealt = level.withColumn("parent", F.pmod(F.xxhash64("node", F.lit(len(levels))), F.lit(max(n, 1))).cast("bigint"))
        merged = materialize(
            dealt.groupBy("parent").applyInPandas(_difference_bucket, "node bigint, parent bigint, places array<int>, bytes array<bigint>"),
            "shards",
        )
        levels.append(merged.where("places is not null").select("node", "parent", "places"))
        level = merged.where("places is null").select("node", "bytes")
    placed = levels.pop().select("node", F.col("places").alias("shards"))
    while levels:
        above = small_side(placed.select(F.col("node").alias("parent"), "shards"))
        placed = levels.pop().join(above, "parent").select("node", F.transform("places", lambda p: F.get("shards", p)).alias("shards"))
    return placed.select("node", F.col("shards")[0].alias("shard"))


def _sized(docs: DataFrame) -> DataFrame:
    """``doc_id, node, size, text_crc32``: size is the UTF-8 bytes of the text plus one for its end."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.xxhash64(text).alias("node"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )


def place_documents(docs: DataFrame, n_shards: int = 8, rows_per_task: int = 50_000) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id, text``).

    Shards have near-equal bytes, as far as groups of equal texts, which stay
    together, allow. ``slot`` numbers the documents of a shard from 0 without gaps. A null
    text counts as empty; repeated rows each have a slot.
    """
    sized = materialize(_sized(docs), "sized")
    shards = group_shards(sized.groupBy("node").agg(F.sum("size").alias("size")), n_shards)
    parts = 1 + sized.count() // (n_shards * rows_per_task)
    part = F.pmod(F.xxhash64("doc_id", "node"), F.lit(parts)).alias("part")
    placed = materialize(sized.join(shards, "node").select("doc_id", "size", "text_crc32", "shard", part), "placed")
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    starts = small_side(counts.select("shard", "part", before.alias("start")))
    row = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    numbered = placed.withColumn("row", row).join(starts, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("row")).alias("slot"))


def with_shards(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """``docs`` with a column ``shard``, which replaces one of that name; rows and other columns stay as they are."""
    sized = _sized(docs)
    shards = group_shards(sized.groupBy("node").agg(F.sum("size").alias("size")), n_shards)
    shards = small_side(shards.select(F.col("node").alias("_node"), F.col("shard").alias("_shard")))
    text = F.coalesce(docs["text"], F.lit(""))
    placed = docs.join(shards, F.xxhash64(text) == shards["_node"])
    return placed.select(*(docs[c] for c in docs.columns if c != "shard"), F.col("_shard").alias("shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of eight shards under the law of near-equal ``bytes``.

    ``grown_shard`` is null: a ninth shard would deal all groups anew.
    """
    placed = place_documents(read_table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
