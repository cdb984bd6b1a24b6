"""Mixing sources to target weights by iterative proportional fitting.

Tokens are counted by source, language and topic. The table of counts is raked:
scaled to the target share of every source, then of every language, then of every
topic, and again until it no longer changes. What is left of a cell's tokens is the
probability with which each of its documents is sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import mul

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.documents import without
from strata.operators.combine import small_side
from strata.session import materialize, read_table

MARGINS = ("source", "lang", "topic")
#: Length of the word profile from which topics are found.
PROFILE = 32
#: Texts are split in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 4 << 20
#: Up to this many cells of source, language and topic are raked in memory, more in Spark.
MEMORY_CELLS = 1_000_000
#: Target shares go by a category's tokens to this power, which lifts small ones.
POWER = 0.7
#: The largest factor of a category, the share of all tokens that targets may be missed by, and the step (as a logarithm) that ends a fit.
BOUND, MET, STILL = 1e3, 1e-8, 1e-6
#: Differences below this share of all tokens are rounding.
NOISE = 1e-11
#: Rounds at most, in memory and over a stored table, and Newton's steps for a margin; each brings the margins closer to their targets.
ROUNDS, WATCHED, STORED_ROUNDS, STEPS = 5000, 50, 50, 20


@F.arrow_udf(T.StructType().add("n_tokens", T.LongType()).add("profile", T.ArrayType(T.FloatType())))
def _words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number of words of each text, and its hashed word counts scaled to length one."""
    for texts in batches:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // RUN_BYTES, prepend=-1))
        counts, profiles = [np.zeros(0, np.int64)], [np.zeros((0, PROFILE), np.float32)]
        for a, b in zip(starts, [*starts[1:], len(texts)], strict=True):
            part = pc.utf8_lower(pc.fill_null(texts.slice(a, b - a).cast(pa.large_string()), ""))
            split = pc.ascii_split_whitespace(part)
            codes = split.flatten().dictionary_encode()
            known = np.array(codes.dictionary.to_pylist(), dtype=object)
            hashes = pd.util.hash_array(known, categorize=False) if len(known) else np.zeros(0, np.uint64)
            full = (known != "").astype(np.int64)
            at = codes.indices.to_numpy()
            text = np.repeat(np.arange(b - a), pc.list_value_length(split).to_numpy())
            sign = (1 - 2 * (hashes & np.uint64(1)).astype(np.int64)) * full
            cell = text * PROFILE + ((hashes >> np.uint64(8)) % np.uint64(PROFILE)).astype(np.int64)[at]
            profile = np.bincount(cell, sign[at], (b - a) * PROFILE).reshape(-1, PROFILE)
            counts.append(np.bincount(text, full[at], b - a).astype(np.int64))
            profiles.append((profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1)).astype(np.float32))
        flat = np.concatenate(profiles)
        offsets = pa.array((np.arange(len(flat) + 1) * PROFILE).astype(np.int32))
        yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(offsets, pa.array(flat.ravel()))], names=["n_tokens", "profile"])


def with_topics(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """``doc_id, text_hash, source, lang, n_tokens, topic`` of every row of ``docs``.

    Topics are clusters of word profiles, less the mean profile of their language,
    so that a topic is not just a language. All documents take part in finding them.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", "lang", _words("text").alias("w"))
    words = materialize(words.select("doc_id", "text_hash", "source", "lang", "w.*"), "profiles")
    means = words.groupBy("lang").agg(F.array(*(F.avg(F.col("profile")[i]) for i in range(PROFILE))).alias("mean"))
    means = small_side(means.select(F.col("lang").alias("_lang"), "mean"))
    own = F.zip_with("profile", "mean", lambda a, b: (a - b).cast("float"))
    centred = materialize(words.join(means, words["lang"].eqNullSafe(means["_lang"])).select("doc_id", "text_hash", "source", "lang", "n_tokens", own.alias("own")), "profiles")
    points = centred.withColumn("own", array_to_vector("own"))
    k = centred.select("own").distinct().limit(n_topics).count()
    if k < 2:
        return centred.withColumn("topic", F.lit(0)).drop("own")
    model = KMeans(featuresCol="own", predictionCol="topic", k=k, seed=1, maxIter=20).fit(points)
    return model.transform(points).drop("own")


def _factors(tokens: np.ndarray, others: np.ndarray, margin: np.ndarray, target: np.ndarray, factor: np.ndarray, noise: float) -> np.ndarray:
    """The factor of every category of a margin that meets its target, the other margins' product being ``others``.

    What a category gives is made of straight lines in its factor, so a few of Newton's steps do.
    """
    for _ in range(STEPS):
        rate = others * factor[margin]
        full = np.bincount(margin, tokens * (rate >= 1), len(target))
        free = np.bincount(margin, tokens * np.where(rate < 1, rate, 0), len(target))
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where((target > full) & (free > 0), (target - full) / free, np.where(full + free > target, target / (full + free), 1))
        scale[np.abs(full + free - target) <= noise] = 1
        new = np.clip(factor * scale, 1 / BOUND, BOUND)
        if np.abs(np.log(new / factor)).max(initial=0) <= STILL / 100:
            return new
        factor = new
    return factor


def rake(tokens: np.ndarray, margins: list[np.ndarray], targets: list[np.ndarray]) -> np.ndarray:
    """Sampling probability of every cell, by iterative proportional fitting.

    ``tokens`` has the tokens of each cell, ``margins`` the category of each cell for every
    margin, ``targets`` the tokens wanted in each category. A cell's probability is the product of one factor
    per margin, or 1 where that is more: what a full cell cannot give, the others of its category do. Each step sets
    the factors of one margin to what its targets ask for, the best step on a concave function of all factors; as they stay
    within BOUND, the steps shrink. Ends when all targets are met, no factor moves by more than STILL, the error has not fallen by a hundredth in
    WATCHED rounds, or after ROUNDS rounds. Targets that
    no probabilities can meet together leave some factors at their bound, and the least error that these allow.
    """
    total = tokens.sum()
    start = min(1.0, targets[0].sum() / max(total, 1))
    factors = [np.ones(len(t)) for t in targets]
    off, marked = np.inf, np.inf
    for n in range(ROUNDS):
        if n % WATCHED == 0:
            if n > WATCHED and off > 0.99 * marked:
                break
            marked = off
        before = np.concatenate(factors)
        for k, (margin, target) in enumerate(zip(margins, targets, strict=True)):
            others = start * np.prod([f[m] for i, (m, f) in enumerate(zip(margins, factors, strict=True)) if i != k], axis=0)
            factors[k] = _factors(tokens, others * np.ones(len(tokens)), margin, target, factors[k], NOISE * total)
        p = np.minimum(1, start * np.prod([f[m] for m, f in zip(margins, factors, strict=True)], axis=0))
        off = sum(np.abs(np.bincount(m, tokens * p, len(t)) - t).sum() for m, t in zip(margins, targets, strict=True))
        if off <= MET * total or np.abs(np.log(np.concatenate(factors) / before)).max(initial=0) <= STILL:
            break
    return p


def rake_stored(cells: DataFrame, targets: dict[str, DataFrame], start: float) -> DataFrame:
    """:func:`rake` for any number of cells, in Spark: one aggregate per margin and step, and at most STORED_ROUNDS rounds.

    ``cells`` has a column for every margin, and ``tokens``; ``targets`` has for every margin its categories
    (a column of its name) and the tokens wanted (``target``). Adds ``probability``.
    """
    names = list(targets)
    rate = F.lit(start) * reduce(mul, (F.col(f"_{n}") for n in names))
    given = F.col("tokens") * F.least(rate, F.lit(1.0))
    cells = cells.select("*", *(F.lit(1.0).alias(f"_{n}") for n in names))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for _ in range(STORED_ROUNDS):
        moved = off = 0.0
        for name in names:
            factor = F.col(f"_{name}")
            sums = cells.groupBy(name).agg(F.first(factor).alias("_old"), F.sum(F.when(rate >= 1, F.col("tokens")).otherwise(0)).alias("_full"), F.sum(F.when(rate < 1, given).otherwise(0.0)).alias("_free"))
            wanted = targets[name].select(F.col(name).alias("_of"), "target")
            have = F.col("_full") + F.col("_free")
            scale = F.when(F.abs(have - F.col("target")) <= NOISE * total, 1.0).when((F.col("target") > F.col("_full")) & (F.col("_free") > 0), (F.col("target") - F.col("_full")) / F.col("_free")).when(have > F.col("target"), F.col("target") / have).otherwise(1.0)
            new = F.greatest(F.lit(1 / BOUND), F.least(F.lit(BOUND), F.col("_old") * scale))
            steps = small_side(sums.join(wanted, sums[name].eqNullSafe(F.col("_of"))).select("_of", new.alias("_new"), F.abs(F.log(new / F.col("_old"))).alias("_moved")))
            moved = max(moved, steps.agg(F.max("_moved")).first()[0] or 0.0)
            joined = cells.join(steps, cells[name].eqNullSafe(steps["_of"]))
            cells = materialize(joined.withColumn(f"_{name}", F.col("_new")).drop("_of", "_new", "_moved"), "cells")
        for name in names:
            sums = cells.groupBy(name).agg(F.sum(given).alias("_given"))
            wanted = targets[name].select(F.col(name).alias("_of"), "target")
            off += sums.join(wanted, sums[name].eqNullSafe(F.col("_of"))).agg(F.sum(F.abs(F.col("_given") - F.col("target")))).first()[0] or 0.0
        if off <= MET * total or moved <= STILL:
            break
    return cells.withColumn("probability", F.least(rate, F.lit(1.0))).drop(*(f"_{n}" for n in names))


def _wanted(cells: DataFrame, name: str, fraction: float, shares: dict | None) -> DataFrame:
    """Tokens wanted in each category of a margin (``target``): a fraction of all, by given shares or tempered ones."""
    sums = cells.groupBy(name).agg(F.sum("tokens").cast("double").alias("_tokens"))
    if shares is None:
        sums = sums.withColumn("_share", F.pow(F.greatest("_tokens", F.lit(0.0)), F.lit(POWER)))
    else:
        kind = cells.schema[name].dataType.simpleString()
        given = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in shares.items()], f"_of {kind}, _share double")
        sums = sums.join(given, sums[name].eqNullSafe(given["_of"]), "left").drop("_of")
    totals = sums.agg(F.sum("_tokens").alias("_all"), F.sum("_share").alias("_shares"))
    share = F.coalesce("_share", F.lit(0.0)) / (F.lit(1.0) if shares is not None else F.greatest("_shares", F.lit(1e-300)))
    return materialize(sums.join(F.broadcast(totals)).select(name, (share * fraction * F.col("_all")).alias("target")), "targets")


def mix(docs: DataFrame, fraction: float = 0.7, targets: dict[str, dict] | None = None, seed: int = 0, memory_cells: int = MEMORY_CELLS) -> DataFrame:
    """Sample ``docs`` (``doc_id, text, source, lang``) to target shares of sources, languages and topics.

    Returns ``doc_id, text_hash, source, lang, topic, n_tokens, probability, sampled`` for
    every row. The sample is expected to hold ``fraction`` of all tokens. ``targets``
    gives the share of every value of ``source`` or ``lang``; where it has none,
    shares that lift small categories are used: each one's tokens to the power POWER. Nulls are a category of their own (None).
    Rows that repeat an id and a text are sampled together; a text without words goes by its
    cell like any other.
    """
    labelled = materialize(with_topics(docs.select("doc_id", "text", "source", "lang")), "topics")
    cells = materialize(labelled.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    wanted = {name: _wanted(cells, name, fraction, (targets or {}).get(name)) for name in MARGINS}
    if cells.count() > memory_cells:
        rates = rake_stored(cells, wanted, fraction)
    else:
        held, codes, aims = cells.toPandas(), [], []
        for name in MARGINS:
            code, values = pd.factorize(held[name].astype(object), use_na_sentinel=False)
            aim = {None if pd.isna(r[0]) else r[0]: r[1] for r in wanted[name].collect()}
            codes.append(code)
            aims.append(np.array([aim[None if pd.isna(v) else v] for v in values], float))
        held["probability"] = rake(held["tokens"].to_numpy(float), codes, aims)
        rows = [tuple(None if pd.isna(v) else v for v in r) for r in held[[*MARGINS, "probability"]].itertuples(index=False)]
        rates = docs.sparkSession.createDataFrame(rows, "source string, lang string, topic int, probability double")
    rates = small_side(rates.select(*(F.col(c).alias(f"_{c}") for c in MARGINS), "probability"))
    same = [labelled[c].eqNullSafe(rates[f"_{c}"]) for c in MARGINS]
    draw = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return labelled.join(rates, same).select("doc_id", "text_hash", *MARGINS, "n_tokens", "probability", (draw < F.col("probability")).alias("sampled"))


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`mix` samples, with all their columns."""
    return without(docs, mix(docs).where("not sampled"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability of every document, and whether it is sampled."""
    return mix(read_table(spark, root, "documents")).drop("text_hash")
