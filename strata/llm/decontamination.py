"""Benchmark decontamination by winnowing.

Documents and benchmark items are fingerprinted by winnowing: of every
``SPAN - GRAM + 1`` consecutive word 8-grams the smallest hash is kept, so any
span of SPAN words that two texts share leaves a fingerprint in both. Documents
that share one are candidates; their matches are extended to exact windows of
item words. All steps are column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import gram_hashes, windowed
from strata.llm.documents import without
from strata.operators.combine import small_side
from strata.session import materialize, read_table

#: Words of an item that a document must repeat in a row, and of the hashed grams.
SPAN, GRAM = 13, 8
#: What separates words: all of ASCII but digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS), "")


def exact_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case: runs of digits, letters and all characters beyond ASCII."""
    return _split(F.translate(text, UPPER, UPPER.lower()))


def winnow(words: Column) -> Column:
    """The smallest 8-gram hash of every window of six, each once."""
    return F.array_distinct(windowed(gram_hashes(words, GRAM), (1, 2, 2), F.least))


def _short_gram(words: Column) -> Column:
    """For an item too short to winnow, the largest power of two that it has in words."""
    n = F.size(words)
    return F.when(n >= SPAN, F.lit(None)).when(n >= 8, 8).when(n >= 4, 4).when(n >= 2, 2).when(n >= 1, 1)


def _item_windows(items: DataFrame) -> DataFrame:
    """``length, window, item_ids``: the exact windows of all items, each with the items that hold it."""
    words = items.select("item_id", exact_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(SPAN))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = words.select(
        "item_id", length.alias("length"), F.explode(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, length)))).alias("window")
    )
    return windows.groupBy("length", "window").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))


def _candidates(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``key, n_words, candidate`` for every distinct key: whether it shares a fingerprint with any item.

    Fingerprints are of the same words as exact windows, so they miss nothing that these would match.
    """
    words = items.select(exact_words(F.col("text")).alias("words"))
    words = words.withColumn("gram", _short_gram(F.col("words"))).where(F.size("words") > 0)
    short = sorted(r[0] for r in words.select("gram").distinct().collect() if r[0])
    first = F.lit(None).cast("array<bigint>")
    for gram in short:
        first = F.when(F.col("gram") == gram, F.slice(gram_hashes(F.slice("words", 1, gram), gram), 1, 1)).otherwise(first)
    prints = words.select(F.explode(F.when(F.col("gram").isNull(), winnow(F.col("words"))).otherwise(first)).alias("print"))
    prints = small_side(prints.distinct().withColumn("found", F.lit(1)))

    texts = docs.select("key", exact_words(F.col("text")).alias("words"))
    own = winnow(F.col("words"))
    if short:
        own = F.array_distinct(F.concat(own, *(gram_hashes(F.col("words"), gram) for gram in short)))
    marks = texts.select("key", F.size("words").cast("bigint").alias("n_words"), F.explode_outer(own).alias("print"))
    found = marks.join(prints, "print", "left")
    return found.groupBy("key", "n_words").agg(F.max("found").isNotNull().alias("candidate"))


def _hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``key, n_hit, item_ids`` of documents that hold exact windows."""
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    words = docs.select("key", exact_words(F.col("text")).alias("words"))
    n = F.size("words")

    def at(length: int) -> Column:
        starts = F.when(n >= length, F.sequence(F.lit(1), F.greatest(n - length + 1, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(
            starts,
            lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), F.xxhash64(F.slice("words", i, length)).alias("window")),
        )

    if not lengths:
        return words.select("key", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("item_ids")).limit(0)
    spans = words.select("key", F.inline(F.concat(*(at(length) for length in lengths))))
    found = spans.join(windows, ["length", "window"]).groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
            (a["n"] + F.greatest(s["start"] + s["length"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return found.select("key", covered.alias("n_hit"), F.transform("item_ids", lambda i: i.cast("string")).alias("item_ids"))


def contamination(docs: DataFrame, items: DataFrame, share: int = 20) -> DataFrame:
    """What each document of ``docs`` (``doc_id, text``) repeats of the benchmark ``items`` (``item_id, text``).

    ``doc_id, text_hash, n_words, n_hit, item_ids, contaminated``. A hit word lies in
    an occurrence of 13 consecutive words of an item, or of all words of a shorter
    item. ``item_ids`` lists the items found, as sorted strings; an item without an
    id counts for hits only. A document is contaminated if hit words make up one
    in ``share`` of its words or more.

    There is one row per distinct pair of ``doc_id`` and text, so repeated rows give
    one row; null and empty texts have no words and are never contaminated. Other
    columns of the inputs are not read.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    texts = docs.select(key, "text")
    windows = small_side(_item_windows(items.select("item_id", "text")))
    judged = materialize(_candidates(texts, items.select("text")), "fingerprints")
    chosen = small_side(judged.where("candidate").select("key"))
    hits = _hits(texts.join(chosen, "key", "left_semi").dropDuplicates(["key"]), windows)
    n = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return judged.join(hits, judged.key.eqNullSafe(hits.key), "left").select(
        judged.key["doc_id"].alias("doc_id"),
        judged.key["text_hash"].alias("text_hash"),
        "n_words",
        n.alias("n_hit"),
        F.array_sort(F.coalesce("item_ids", F.array().cast("array<string>"))).alias("item_ids"),
        ((n > 0) & (n * share >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    return without(docs, contamination(docs, items).where("contaminated"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document of ``documents`` with the items of ``benchmark``."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
