"""Token counts against the tokenizer run over whole texts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
TOKENIZER = os.path.join(FOLDER, "word_bpe_49k.json")

TEXTS = [
    None,
    "",
    " \n\t ",
    "It's one line.\n\nAnd THEY'LL  say: 3.14 + 42!",
    "a<|endoftext|>b <|startoftext|> c",
    "no break space ́combining ΣΑΣ \x1c odd \x85 x",
    "日本語のテキスト" * 50,
    "word " * 30_000,
    "x" * 20_000,
    "It's one line.\n\nAnd THEY'LL  say: 3.14 + 42!",
]


def test_equals_whole_text_tokenization(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = dict(df.select("doc_id", token_counts.token_count(spark, F.col("text"), TOKENIZER)).collect())
    whole = Tokenizer.from_file(TOKENIZER)
    assert got == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in rows}


def test_sample_documents_equal_whole_text_tokenization(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.doc_id: r for r in token_counts.document_token_counts(spark, root).collect()}
    whole = Tokenizer.from_file(TOKENIZER)
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(texts)
    for r in texts:
        n = len(whole.encode(r.text or "", add_special_tokens=False).ids)
        assert (got[r.doc_id].n_tokens, got[r.doc_id].over_limit) == (n, n > 2048)
        assert got[r.doc_id].n_bytes == len((r.text or "").encode())


def test_tokenizer_that_keeps_white_space_is_refused(spark):
    with pytest.raises(ValueError, match="white space"):
        token_counts.token_count(spark, F.col("text"), os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert df.select(token_counts.token_count(spark, F.col("text"), TOKENIZER)).collect() == []
