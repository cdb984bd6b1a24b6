"""Strict spans against plain regular expressions, and held-out accuracy of the trees. All data is invented."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import functions as F

from strata.llm import pii


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def strict(text: str | None) -> list[tuple]:
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    for kind, (pattern, ok) in rules.items():
        out += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if ok(m)]
    return out


TEXTS = [
    None,
    "",
    "a@b.c_d@e.f a@b.c@d.e x..y@-.- @a.b a@b",
    "1.2.3.4.5.6.7.8 256.1.1.1 00255.0.0.1 1.2.3",
    "4111 1111 1111 1111, 4111111111111112 4111-1111-1111-1111-1",
    "+1 (283) 555-6500 +49.30.1234567. +1 2 +((( + 12",
    "é😀 bob@mail.example 10.0.0.1 é +44 20 7946 0958",
    "a" * 60_000 + " " + "1" * 60_000 + " " + "a.b" * 20_000 + "@x" + ".y" * 30_000,
    'password=ef5f08a44296d48198 and token = "4b579d3cee1dcaf48e80dfd04d785e892fc7d365" or call (283) 555-6500.',
    "On 2024-05-17 order no 1234-5678, see chapter_123 there.",
]


def test_strict_spans_of_odd_texts(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    got = {(r.doc_id, r.kind, r.start, r.end) for r in pii.candidates(df).where("strict").collect()}
    assert got == {(i, *s) for i, t in enumerate(TEXTS) for s in strict(t)}


def test_trees_find_secrets_and_leave_plain_identifiers(spark):
    model, threshold = pii.train(pii.examples(spark))
    fresh = pii.examples(spark, 16_000).where("id >= 12000")
    scored = model.transform(pii.features(fresh)).select("label", (pii.score(F.col("probability")) >= threshold).alias("found"))
    hits = {(r.label, r.found): r["count"] for r in scored.groupBy("label", "found").count().collect()}
    assert hits[1.0, True] / (hits[1.0, True] + hits.get((0.0, True), 0)) > 0.95
    assert hits[1.0, True] / (hits[1.0, True] + hits.get((1.0, False), 0)) > 0.8
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    more = {(r.doc_id, TEXTS[r.doc_id][r.start : r.end]) for r in pii.personal_spans(df).where("not strict").collect()}
    assert {(8, "ef5f08a44296d48198"), (8, "4b579d3cee1dcaf48e80dfd04d785e892fc7d365"), (8, "(283) 555-6500")} <= more
    assert not [x for x in more if x[0] == 9]
    assert pii.personal_spans(df.limit(0)).collect() == []


#: Invented sentences in other words than the examples, with the span to find in each, if any.
SENTENCES = [
    ("If nobody answers, call 5551234567 after lunch.", "5551234567"),
    ("My login is sam and the password: hunterhunter, do not share.", "hunterhunter"),
    ("Please phone 0301234567 about the flat.", "0301234567"),
    ("export API_SECRET=kfjwpqmzntbvxr", "kfjwpqmzntbvxr"),
    ("The town counted 1234567 visitors in ten years.", None),
    ("Your invoice no 4820193847 was paid in full.", None),
    ("The secret international organisation met again.", None),
    ("Their responsibilities: administration, transportation.", None),
]


def test_sentences_outside_the_examples(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SENTENCES)], "doc_id long, text string")
    found = {(r.doc_id, SENTENCES[r.doc_id][0][r.start : r.end]) for r in pii.personal_spans(df).collect()}
    assert found == {(i, span) for i, (_, span) in enumerate(SENTENCES) if span}


def test_sample_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.doc_id: r for r in pii.document_pii(spark, root).collect()}
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(texts)
    for r in texts:
        want, row = strict(r.text), got[r.doc_id]
        names = [":".join(map(str, s)) for s in want]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[0] == k for s in want) for k in pii.BASE)
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(names) <= set(row.spans.split(","))
