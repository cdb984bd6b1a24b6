"""Near duplicates by consistent sampling of shingles, with TF-IDF weights and without.

A text is the set of its runs of five words, weighted by how often it has them and
how few documents do. Consistent weighted samples agree between two texts with
the probability of their weighted Jaccard similarity, and samples without weights with
that of the plain one. Both are banded into buckets, and inside a bucket the
similarities are computed exactly. Links join texts into classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.documents import without
from strata.operators.combine import small_side
from strata.plans.network import connected_components
from strata.session import materialize, read_table

#: Words of a shingle, and the similarity from which two texts are near duplicates.
SHINGLE, SIMILAR = 5, 0.8
#: A pair of texts at SIMILAR misses all common buckets with at most this probability.
MISS = 5e-4
#: Document frequencies are kept for this many groups of shingles (as a power of two), whatever the corpus.
GROUP_BITS = 18
#: Tables of random numbers that samples take turns to draw from, the size of each (as a power of two), and shingles that are sampled at a time.
TABLES, TABLE_BITS, RUN = 64, 15, 60_000

_ODD = np.random.default_rng(1).integers(0, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[-1]
    return x ^ (x >> np.uint64(29))


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles of runs of texts, their counts, and where each text ends.

    Words are runs between ASCII white space in lower case. A text of fewer than
    five words is one shingle, one without words has none.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // (6 * RUN)
    firsts = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(firsts, [*firsts[1:], len(texts)], strict=True):
        part = pc.fill_null(texts.slice(a, b - a).cast(pa.large_string()), "")
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(part)))
        codes = split.flatten().dictionary_encode()
        known = np.array(codes.dictionary.to_pylist(), dtype=object)
        words = pd.util.hash_array(known, categorize=False)[codes.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        grams = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
        for k in range(SHINGLE):
            grams += words[k : k + len(grams)] * _ODD[k]
        grams = _mixed(grams)
        found, counts = [], []
        for start, end, empty in zip([0, *ends[:-1]], ends, pc.equal(pc.binary_length(pc.ascii_trim_whitespace(part)), 0).to_pylist(), strict=True):
            if empty:
                own = np.zeros(0, np.uint64)
            elif end - start < SHINGLE:
                own = _mixed((words[start:end] * _ODD[: end - start]).sum(keepdims=True) + np.uint64(end - start))
            else:
                own = grams[start : end - SHINGLE + 1]
            own, n = np.unique(own, return_counts=True)
            found.append(own)
            counts.append(n)
        yield np.concatenate(found), np.concatenate(counts), np.cumsum([len(x) for x in found])


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every group of shingles, over all rows of ``docs`` (``text``).

    ``1 + ln(documents / documents with a shingle of the group)``. Shingles share a group
    by hash; a group's share of documents does not depend on the corpus size, so
    neither do the weights.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((1 << GROUP_BITS) + 1, np.int64)
        for batch in batches:
            totals[-1] += batch.num_rows
            for found, _, _ in _runs(batch.column(0)):
                totals[:-1] += np.bincount((found >> np.uint64(64 - GROUP_BITS)).astype(np.int64), minlength=1 << GROUP_BITS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(totals[used])], names=["shingles", "n"])

    sums = docs.select("text").mapInArrow(count, "shingles int, n bigint").groupBy("shingles").agg(F.sum("n").alias("n"))
    rows = sums.toPandas()  # at most one row for each of the fixed number of groups
    totals = np.zeros((1 << GROUP_BITS) + 1)
    totals[rows["shingles"].to_numpy(dtype=np.int64)] = rows["n"]
    return (1 + np.log((1 + totals[-1]) / (1 + np.minimum(totals[:-1], totals[-1])))).astype(np.float32)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Tables of r, 1 / r, b and c - r + r * b for numbers r from Gamma(2, 1), c from log Gamma(2, 1) and uniform b."""
    rng, shape = np.random.default_rng(7), (TABLES, 1 << TABLE_BITS)
    r = rng.gamma(2, 1, shape).astype(np.float32)
    c = np.log(rng.gamma(2, 1, shape)).astype(np.float32)
    r, b = np.maximum(r, np.float32(1e-3)), rng.random(shape, np.float32)
    return r, 1 / r, b, c - r + r * b


def _sampled(found: np.ndarray, weights: np.ndarray, ends: np.ndarray, samples: int) -> np.ndarray:
    """Consistent weighted samples, one row each, of the texts (all with shingles) that end at ``ends``."""
    sizes = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), sizes)
    logs = np.log(weights)
    out = np.empty((samples, len(ends)), np.uint64)
    for k in range(samples):
        at = ((found * _ODD[k]) >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        r, inverse, b, c = (table[k % TABLES].take(at) for table in _draws())
        t = np.floor(logs * inverse + b)
        a = c - r * t
        low = np.minimum.reduceat(a, ends - sizes)
        least = np.flatnonzero(a == low.take(text))
        least = least[np.diff(text[least], prepend=-1) > 0]
        out[k] = _mixed(found[least] + t[least].astype(np.int64).view(np.uint64) * _ODD[-2])
    return out


def _least(found: np.ndarray, ends: np.ndarray, samples: int) -> np.ndarray:
    """Consistent samples without weights, one row each, of the texts (all with shingles) that end at ``ends``."""
    starts, mixed = np.concatenate([[0], ends[:-1]]), _mixed(found)
    return np.stack([np.minimum.reduceat(mixed * odd, starts) for odd in _ODD[:samples]])


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values, kind))


def _signature(spark: SparkSession, text: Column, weights, rows: int, bands: int) -> Column:
    """``node``, a hash of a text's weighted shingles (null if it has none), and the keys of its ``bands``.

    There are ``bands`` keys from weighted samples and as many from samples without weights.
    """

    @F.arrow_udf("struct<node: bigint, bands: array<bigint>>")
    def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            nodes, keys, given = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
            for found, counts, ends in _runs(texts):
                full = np.diff(ends, prepend=0) > 0
                given.append(full)
                ends = ends[full]
                if not len(ends):
                    nodes.append(np.zeros(len(full), np.int64))
                    continue
                weight = counts * weights.value[(found >> np.uint64(64 - GROUP_BITS)).astype(np.int64)]
                drawn = np.concatenate([_sampled(found, weight.astype(np.float32), ends, rows * bands), _least(found, ends, rows * bands)])
                band = (drawn.reshape(2 * bands, rows, -1) * _ODD[:rows, None]).sum(axis=1, dtype=np.uint64) + _ODD[: 2 * bands, None]
                keys.append(_mixed(band).T.ravel().view(np.int64))
                node = np.zeros(len(full), np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                node[full] = np.add.reduceat(_mixed(found * _ODD[9] + counts.astype(np.uint64)), starts).view(np.int64)
                nodes.append(node)
            has = np.concatenate(given)
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(nodes), mask=~has), _lists(np.concatenate(keys), has * 2 * bands, pa.int64())], names=["node", "bands"]
            )

    return signature(text)


def _weighted(text: Column, weights) -> Column:
    """Shingles of a text and their weights."""

    @F.arrow_udf("struct<shingles: array<bigint>, counts: array<float>, weights: array<float>>")
    def weighted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = list(_runs(texts)) or [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            found, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            sizes = np.concatenate([np.diff(p[2], prepend=0) for p in parts])
            weight = weights.value[(found >> np.uint64(64 - GROUP_BITS)).astype(np.int64)]
            columns = [_lists(found.view(np.int64), sizes, pa.int64()), _lists(counts, sizes, pa.float32()), _lists(weight, sizes, pa.float32())]
            yield pa.StructArray.from_arrays(columns, names=["shingles", "counts", "weights"])

    return weighted(text)


def _compare(bucket: pa.Table) -> pa.Table:
    """Links that join the members of one bucket, and how similar each is to its centre.

    Every pair is compared, by the larger of the weighted and the plain Jaccard
    similarity. Members that similar pairs join, directly or through others, are
    each linked to the smallest node among them, so buckets with the same members
    return the same links.
    """
    nodes = bucket["node"].to_numpy()
    lists = bucket["shingles"].combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy()
    member = np.repeat(np.arange(len(nodes)), sizes)
    shingle, count, weight = (bucket[c].combine_chunks().flatten().to_numpy() for c in ("shingles", "counts", "weights"))
    order = np.argsort(shingle, kind="stable")
    _, first, among = np.unique(shingle[order], return_index=True, return_counts=True)
    place = np.empty(len(order), np.int64)
    place[order] = np.repeat(np.arange(len(first)), among)
    holder, held = member[order], (count * weight)[order]
    total = np.bincount(member, count * weight, len(nodes))
    joined, near = np.arange(len(nodes)), (np.zeros(len(nodes)), np.zeros(len(nodes)))
    ends = np.cumsum(sizes)
    for x, (start, end) in enumerate(zip(ends - sizes, ends, strict=True)):
        own = place[start:end]
        times = among[own]
        at = np.arange(times.sum()) + np.repeat(first[own] - np.cumsum(times) + times, times)
        both = np.bincount(holder[at], minlength=len(nodes))
        shared = np.bincount(holder[at], np.minimum(held[at], np.repeat((count * weight)[start:end], times)), len(nodes))
        alike = both / (sizes[x] + sizes - both), shared / (total[x] + total - shared)
        if nodes[x] == bucket["centre"][0].as_py():
            near = alike
        for y in np.flatnonzero(np.maximum(*alike) >= SIMILAR):
            if joined[x] != joined[y]:
                joined[joined == joined[y]] = joined[x]
    least = pd.Series(nodes).groupby(joined).transform("min").to_numpy()
    links = [(n, m, 0.0, 0.0) for n, m in zip(nodes, least, strict=True) if n != m]
    centre = bucket["centre"][0].as_py()
    links += [(n, None, p, w) for n, p, w in zip(nodes, *near, strict=True) if n != centre] if bucket["salted"][0].as_py() else []
    columns = zip(*links, strict=True) if links else ((), (), (), ())
    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
    return pa.table([pa.array(v, k) for v, k in zip(columns, kinds, strict=True)], names=["src", "dst", "plain", "weighted"]).append_column(
        "band", pa.array([bucket["band"][0].as_py()] * len(links), pa.int64())
    )


def _linked(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``src, dst, plain, weighted, band`` from comparing the members (``band, salt, node, centre, salted``) of each bucket."""
    return (
        members.join(sets, "node").groupBy("band", "salt").applyInArrow(_compare, "src bigint, dst bigint, plain double, weighted double, band bigint")
    )


def near_duplicate_links(texts: DataFrame, weights: np.ndarray, max_members: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Nodes of all ``texts`` (``doc_id, text``) and links between similar nodes.

    Texts with equal shingles are one node, held once: ``node, owner`` (the
    smallest ``doc_id``), ``text_hash`` of a text and ``bands``. A bucket of more than ``max_members``
    nodes is compared in parts, each with the bucket's centre. Nodes that may still have
    a link across parts (by the triangle inequality of either Jaccard distance) are
    banded anew with longer keys in more bands, and twice the bound, until no such
    bucket is left.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(weights)
    pending, all_nodes, links, rows = texts, None, [], 4
    while True:
        bands = math.ceil(math.log(MISS) / math.log(1 - SIMILAR**rows))
        signed = pending.select("doc_id", F.xxhash64("text").alias("text_hash"), _signature(spark, F.col("text"), shared, rows, bands).alias("s"))
        nodes = materialize(
            signed.select("doc_id", "text_hash", "s.*")
            .groupBy("node", "text_hash")
            .agg(F.min("doc_id").alias("owner"), F.any_value("bands").alias("bands")),
            "nodes",
        )
        all_nodes = all_nodes or nodes
        held = nodes.where("node is not null").groupBy("node").agg(
            F.min_by("text_hash", "text_hash").alias("text_hash"), F.any_value("bands").alias("bands")
        )
        keys = held.select("node", F.explode("bands").alias("band"))
        same = F.bit_xor(F.xxhash64("node")).alias("same")
        buckets = keys.groupBy("band").agg(F.count("node").alias("size"), F.min("node").alias("centre"), same).where("size > 1")
        buckets = buckets.groupBy("size", "centre", "same").agg(F.min("band").alias("band"))  # equal buckets once
        parts = F.ceil(F.col("size") / max_members)
        members = materialize(
            keys.join(buckets, "band")
            .withColumn("salted", F.col("size") > max_members)
            .withColumn("salt", F.when(F.col("salted"), F.pmod(F.xxhash64("node", "band"), parts)).otherwise(F.lit(0)))
            .select("band", "salt", "node", "centre", "salted", parts.alias("parts")),
            "buckets",
        )
        centres = members.where("salted and node = centre").select(
            "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("salt"), "node", "centre", "salted"
        )
        dealt = members.where("not salted or node <> centre").drop("parts").unionByName(centres)
        wanted = small_side(held.join(members.select("node").distinct(), "node").select("node", "text_hash"))
        own = texts.select(F.xxhash64("text").alias("text_hash"), "text").join(wanted, "text_hash").dropDuplicates(["node"])
        sets = own.select("node", _weighted(F.col("text"), shared).alias("w")).select("node", "w.*")
        found = materialize(_linked(dealt, sets), "links")
        links.append(found.where("dst is not null").select("src", "dst").distinct())
        sides = found.where("dst is null")
        kinds = ("plain", "weighted")
        far = sides.where(F.greatest(*kinds) < SIMILAR).groupBy("band").agg(*(F.max(k).alias(f"{k}_outside") for k in kinds))
        near = reduce(Column.__or__, (F.col(k) <= F.col(f"{k}_outside") + (1 - SIMILAR) for k in kinds))
        open_ = sides.join(far, "band").where(near).select(F.col("src").alias("node")).distinct()
        if sides.isEmpty() or (open_ := materialize(open_, "open")).isEmpty():
            return all_nodes, reduce(DataFrame.unionByName, links)
        again = small_side(held.join(open_, "node").select("text_hash"))
        pending = texts.withColumn("text_hash", F.xxhash64("text")).join(again, "text_hash", "left_semi").select("doc_id", "text")
        rows, max_members = rows + 4, 2 * max_members


def near_duplicate_classes(docs: DataFrame, max_members: int = 1000) -> DataFrame:
    """``doc_id, text_hash, class_id`` for every distinct pair of id and text of ``docs`` (``doc_id, text``).

    Two texts are linked if their weighted or plain Jaccard similarity over
    five-word shingles is at least 0.8 (plain, so that a large group of copies,
    whose shingles are frequent by its own doing, stays together); classes are what
    links join, named by their smallest ``doc_id``. Texts without words, nulls
    included, are one class. Rows without an id take part, and name a class only if it has no id.
    """
    texts = docs.select("doc_id", "text")
    nodes, links = near_duplicate_links(texts, shingle_weights(texts), max_members)
    found = connected_components(links)
    label = F.coalesce("component", nodes["node"])
    joined = materialize(nodes.join(found.withColumnRenamed("node", "_node"), nodes["node"] == F.col("_node"), "left").select(
        "text_hash", "owner", label.alias("label")
    ), "classes")
    named = joined.groupBy("label").agg(F.min("owner").alias("class_id"))
    classes = joined.join(named, joined["label"].eqNullSafe(named["label"])).select("text_hash", "class_id")
    return texts.select("doc_id", F.xxhash64("text").alias("text_hash")).distinct().join(classes, "text_hash").select("doc_id", "text_hash", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one that names it. Rows that repeat an id stay together."""
    classes = near_duplicate_classes(docs)
    other = F.col("doc_id").isNull() & F.col("class_id").isNotNull() | (F.col("doc_id") != F.col("class_id"))
    return without(docs, classes.where(other))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, class_id`` of every document; documents of one class are near duplicates."""
    return near_duplicate_classes(read_table(spark, root, "documents")).select("doc_id", "class_id")
