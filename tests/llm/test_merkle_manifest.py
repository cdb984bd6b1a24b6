"""Manifest proofs against a tree that is built whole."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from strata.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, pos int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict, text: str | None) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some nodes, and for each the digests before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            start = i // 8 * 8
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 8])))
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def expected(rows: list[dict]) -> list[tuple]:
    trees: dict = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    done = {}
    for lang in langs:
        trees[lang].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        done[lang] = climb([leaf(r, r["text"]) for r in trees[lang]])
    root, above = climb([done[lang][0] for lang in langs])
    out = []
    for lang, up in zip(langs, above, strict=True):
        for row, own in zip(trees[lang], done[lang][1], strict=True):
            text = row["text"]
            if text is not None and row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            fold = leaf(row, text)
            for before, after in [*own, *up]:
                fold = sha(before, fold, after)
            out.append((row["doc_id"], leaf(row, row["text"]), done[lang][0], root, sha(*(x for s in [*own, *up] for x in s)), fold, fold == root))
    return sorted(out, key=str)


def document(i: int, lang: str | None) -> dict:
    return {"doc_id": i, "text": [f"Text {i} É", "small", None, ""][i % 4], "lang": lang, "source": None if i % 5 == 0 else f"s{i % 3}", "n_chars": i, "digest": "x", "pos": 1}


CASES = {
    "one row": [document(3, "en")],
    "one tree": [document(i, "en") for i in range(9)],
    "nulls and repeated rows": [document(i, None if i < 3 else "") for i in range(8)] + [document(7, "")] * 3 + [{**document(5, "fr"), "doc_id": None}] * 2,
    "many levels and languages": [document(i, "en") for i in range(1100)] + [document(5000 + i, f"l{i % 70}") for i in range(300)] + [document(9999, "é")],
}


@pytest.mark.parametrize("name", CASES)
def test_equals_a_whole_tree(spark, tmp_path, name):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(CASES[name], SCHEMA).repartition(5, F.rand(1)).write.parquet(path)
    got = merkle_manifest.document_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(CASES[name])


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert merkle_manifest.document_manifest(spark, str(tmp_path)).collect() == []


def test_sample_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = [tuple(r) for r in merkle_manifest.document_manifest(spark, root).collect()]
    assert sorted(got, key=str) == expected(rows)
    assert 0 < sum(r[-1] for r in got) < len(got)
