"""Removal of passages that repeat anywhere in a corpus, found at anchors on a difference cover.

A difference cover of period 21 is a set of 5 places such that any two positions
reach a place of the set after the same number of words, at most 20. So whatever positions two
equal passages of 35 words start at, a run of 15 words inside both starts at such a
place in each of them: their anchor. Only anchors are hashed for the whole corpus. Where one recurs, the
windows of 35 words around it are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import spread, text_runs
from strata.operators.combine import small_side
from strata.session import materialize, read_table

#: Every difference modulo PERIOD is that of two of these places.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
#: Words of a passage.
WINDOW = 35
#: Texts are read in runs of about RUN_BYTES, and their bytes hashed BLOCK_BYTES at a time, as hashing takes many times their size.
RUN_BYTES, BLOCK_BYTES = 1 << 20, 1 << 18

_RANDOM = np.random.default_rng(13)
#: A random number for every byte; white space is what separates words.
_BYTE = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASES = _RANDOM.integers(0, 2**61, 2, dtype=np.uint64) * np.uint64(8) + np.uint64(5)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _block_powers(base)[: n + 1] if n <= BLOCK_BYTES else np.cumprod(np.append(np.uint64(1), np.full(n, base)), dtype=np.uint64)


@lru_cache(maxsize=4)
def _block_powers(base: np.uint64) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(BLOCK_BYTES, base)), dtype=np.uint64)


def _hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """A hash of 64 bits of ``values`` from each start to each end, the same wherever the values stand."""
    sums = np.cumsum(np.append(np.uint64(0), values * _powers(base, len(values))[:-1]), dtype=np.uint64)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    out = (sums[ends] - sums[starts]) * _powers(inverse, len(values))[starts]
    out = (out ^ (out >> np.uint64(32))) * _BYTE[7]
    return out ^ (out >> np.uint64(29))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, from whole words of about BLOCK_BYTES at a time."""
    out, word = np.empty(len(starts), np.uint64), 0
    while word < len(starts):
        low = starts[word]
        after = max(word + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        out[word:after] = _hashes(_BYTE[data[low : ends[after - 1]]], starts[word:after] - low, ends[word:after] - low, _BASES[0])
        word = after
    return out


class _Words:
    """Words of a run of texts: a hash of each, the first of every text, and how many it has."""

    def __init__(self, texts: pa.Array) -> None:
        offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])[: len(data)]))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False)[: len(data)])) + 1
        self.hash = _word_hashes(data, starts, ends)
        self.first = np.searchsorted(starts, offsets)
        self.n = np.diff(self.first)

    def windows(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the ``size`` words from each word on."""
        return _hashes(self.hash, at, at + size, _BASES[1]).view(np.int64)


def _anchors(docs: DataFrame, window: int, located: bool) -> DataFrame:
    """``hash`` of the anchors of all texts, and if ``located`` the ``doc``, where it starts (``pos``), and the text's last window."""
    size = window - PERIOD + 1
    names = ["hash", "doc", "pos", "last"] if located else ["hash"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_runs(batch["text"], RUN_BYTES):
                words = _Words(texts)
                n = np.where(words.n >= window, words.n - size + 1, 0)
                rounds = -(-n // PERIOD)
                text = np.repeat(np.arange(len(n)), rounds)
                pos = (spread(np.zeros(len(n), np.int64), rounds) * PERIOD)[:, None] + np.array(COVER)
                text = np.repeat(text, len(COVER))[(keep := (pos < n[text][:, None]).ravel())]
                pos = pos.ravel()[keep]
                columns = [pa.array(words.windows(words.first[text] + pos, size))]
                if located:
                    columns += [batch["doc"].take(pa.array(start + text)), pa.array(pos.astype(np.int32)), pa.array((words.n[text] - window).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc", "text").mapInArrow(find, "hash bigint, doc bigint, pos int, last int" if located else "hash bigint")


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _around(anchors: pa.Array, last: pa.Array, reach: pa.Array) -> pa.Array:
    """First and last starts of the windows that hold one of a text's anchors, run by run."""
    out = []
    for at, end, before in zip(anchors, last.to_pylist(), reach.to_pylist(), strict=True):
        at = np.sort(at.values.to_numpy())
        low, high = np.maximum(at - before, 0), np.minimum(at, end)
        new = np.append(True, low[1:] > high[:-1] + 1)
        out.append(np.column_stack([low[new], high[np.append(new[1:], True)]]).ravel())
    return pa.array(out, pa.list_(pa.int32()))


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """``hash, doc, pos`` of the windows that start in the runs ``near`` of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_runs(batch["text"], RUN_BYTES):
                words, near = _Words(texts), batch["near"].slice(start, len(texts))
                bounds = near.flatten().to_numpy().reshape(-1, 2).astype(np.int64)
                text = np.repeat(np.arange(len(texts)), np.diff(near.offsets.to_numpy()) // 2)
                n = bounds[:, 1] - bounds[:, 0] + 1
                pos, text = spread(bounds[:, 0], n), np.repeat(text, n)
                columns = [pa.array(words.windows(words.first[text] + pos, window)), batch["doc"].take(pa.array(start + text)), pa.array(pos.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["hash", "doc", "pos"])

    return docs.select("doc", "near", "text").mapInArrow(find, "hash bigint, doc bigint, pos int")


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _covered(near: pa.Array, single: pa.Array, window: pa.Array) -> pa.Array:
    """Words that recurring windows cover, as starts and ends: windows start in the runs ``near``, but for ``single`` ones."""
    out = []
    for runs, alone, size in zip(near, single, window.to_pylist(), strict=True):
        bounds = runs.values.to_numpy().reshape(-1, 2).astype(np.int64)
        at = spread(bounds[:, 0], bounds[:, 1] - bounds[:, 0] + 1)
        at = np.setdiff1d(at, alone.values.to_numpy() if alone.is_valid else [], assume_unique=True)
        new = np.append(True, np.diff(at) > size)[: len(at)]
        out.append(np.column_stack([at[new], at[np.append(new[1:], True)[: len(at)]] + size]).ravel().astype(np.int32))
    return pa.array(out, pa.list_(pa.int32()))


@F.arrow_udf(T.StructType().add("text", T.StringType()).add("n_words", T.LongType()).add("n_removed", T.LongType()))
def _without(texts: pa.Array, covered: pa.Array) -> pa.Array:
    """The words of each text that are not covered, joined by one space."""
    kept, n_words, n_removed = [], [], []
    for text, runs in zip(texts, covered, strict=True):
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []
        n = len(words)
        for start, end in reversed(runs.values.to_numpy().reshape(-1, 2).tolist() if runs.is_valid else []):
            del words[start:end]
        kept.append(b" ".join(words) if text.is_valid else None)
        n_words.append(n)
        n_removed.append(n - len(words))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words), pa.array(n_removed)], names=["text", "n_words", "n_removed"])


def remove_repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (``doc_id, text`` and others) without words in a passage of ``window`` words that also starts elsewhere.

    Every copy of such a passage goes, in the same text or in another; rows that repeat an id and a text are copies too.
    Words are what ASCII white space divides, and those kept are joined by one space. Adds ``n_words`` and
    ``n_removed`` (replacing columns of these names). A null text stays null and has no words. Passages are told apart
    by hashes of 64 bits. ``window`` is at least 21.
    """
    keyed = docs.withColumn("_doc", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_doc").alias("doc"), "text").where("text is not null")
    recurring = _anchors(texts, window, located=False).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    hits = _anchors(texts, window, located=True).join(small_side(recurring), "hash")
    hits = hits.groupBy("doc").agg(F.collect_set("pos").alias("anchors"), F.min("last").alias("last"))
    near = small_side(hits.select("doc", _around("anchors", "last", F.lit(PERIOD - 1)).alias("near")))
    around = _windows(texts.join(near, "doc"), window)
    single = around.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"), F.min("pos").alias("pos")).where("n = 1")
    single = single.groupBy("doc").agg(F.collect_list("pos").alias("single"))
    covered = near.join(single, "doc", "left").select(F.col("doc").alias("_doc"), _covered("near", "single", F.lit(window)).alias("_covered"))
    found = keyed.join(small_side(covered.where(F.size("_covered") > 0)), "_doc", "left").withColumn("_kept", _without("text", "_covered"))
    columns = [F.col("_kept.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_removed")]
    return found.select(*columns, "_kept.n_words", "_kept.n_removed")


def document_passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words that repeated passages take from it, and a digest of the rest."""
    found = remove_repeated(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
