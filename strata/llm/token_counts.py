"""Token counts of documents, without materialising token ids.

A tokenizer that drops white space never builds a token across it, so a
text has as many tokens as its space-delimited pre-tokens have together. Each
distinct pre-token of a batch is tokenized once, its number of pieces is
joined to the pre-tokens of every document through their dictionary codes, and
the numbers are summed per document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

#: Texts are split in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 8 << 20
#: A worker remembers the pieces of this many pre-tokens, of at most this many bytes each.
MEMORY_ENTRIES, MEMORY_BYTES = 400_000, 64


@lru_cache(maxsize=1)
def _loaded(definition: str):
    """The tokenizer of a definition and the pieces of pre-tokens seen by this worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _pieces(tokenizer, known: dict[str, int], tokens: list[str]) -> np.ndarray:
    """Number of pieces of each distinct pre-token."""
    new = [t for t in tokens if t not in known]
    found = {}
    for start in range(0, len(new), 10_000):
        part = new[start : start + 10_000]
        for t, e in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
            found[t] = len(e)
    sums = np.fromiter((found[t] if t in found else known[t] for t in tokens), np.int64, len(tokens))
    if len(known) + len(found) > MEMORY_ENTRIES:
        known.clear()
    if len(found) <= MEMORY_ENTRIES:
        known.update((t, n) for t, n in found.items() if len(t) <= MEMORY_BYTES)
    return sums


def _count_run(texts: pa.Array, tokenizer, known: dict[str, int]) -> np.ndarray:
    """Tokens of each text of one run; none for a null."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    codes = split.flatten().dictionary_encode()
    pieces = _pieces(tokenizer, known, codes.dictionary.to_pylist())
    running = np.concatenate([[0], np.cumsum(pieces[codes.indices.to_numpy()], dtype=np.int64)])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
    return running[ends[1:]] - running[ends[:-1]]


def _runs(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about RUN_BYTES each; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes, dtype=np.int64) // RUN_BYTES
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield texts.slice(start, end - start)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of ``text`` (bigint), as the tokenizer gives them without added special tokens.

    ``tokenizer_file`` is a tokenizer definition (JSON) that the driver reads
    and sends to the tasks. It must drop white space; a ValueError says so if it
    does not. Nothing is truncated; a null or empty text has 0 tokens, and
    special tokens written inside a text are counted as the tokenizer does.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    tokenizer, _ = _loaded(definition)
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("one \n two", "one", "two", " \n")]
    if ids[0] != ids[1] + ids[2] or ids[3]:
        raise ValueError(f"{tokenizer_file} keeps white space, so its tokens cannot be counted by pre-token")
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, known = _loaded(shared.value)
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(_count_run(t, tokenizer, known) for t in _runs(texts))]))

    return count(text)


def document_token_counts(spark: SparkSession, root: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens.

    ``doc_id, n_bytes, n_tokens, over_limit``; one row per row of
    ``documents``. The tokenizer defaults to ``word_bpe_49k.json`` in the folder
    named by the environment variable ``TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        token_count(spark, F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
