"""Line dedup by a tree of log templates of fixed depth.

A line's leaf in the tree is its number of tokens and its leading tokens, where
a token with a digit is a variable field. Within a leaf, a template fixes either all
tokens but such fields, or one segment of the line and leaves the rest
variable, so that lines that differ in a name or a phrase still meet. Sentences are
compared word by word as well, wherever in a line they stand, so that a passage copied
into other text is found. Templates
are counted by hash over all documents, so no leaf is ever gathered in one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.combine import small_side
from strata.session import materialize, read_table

#: Leading tokens of a leaf, the fewest tokens that a template fixes beyond them, and segments of a line at most.
DEPTH, FIXED, SEGMENTS = 3, 5, 4
#: Where a line is cut into sentences, and the fewest tokens that make a copy if only two documents share them.
SENTENCE, COPIED = r"(?<=[.!?] )", 8

#: Kinds of templates: a segment of a line, all of it, or words of a sentence.
SEGMENT, WHOLE, PASSAGE = 0, 1, 2

_DIGIT = re.compile(r"\d")
_SENTENCE = re.compile(SENTENCE)
_SENTENCE_END = re.compile(r"[.!?] ")


def templates(line: str, tokens: list[str] | None = None) -> list[str]:
    """The templates that a line may follow, that of the whole line first; none for lines without tokens.

    A line of fewer than FIXED tokens that all have digits is its own template, as nothing else would be fixed.
    """
    tokens = line.split() if tokens is None else tokens
    if not tokens:
        return []
    if _DIGIT.search(line):
        masked = ["<*>" if _DIGIT.search(t) else t for t in tokens]
        tokens = masked if len(tokens) >= FIXED or set(masked) != {"<*>"} else tokens
    leaf = f"{len(tokens)} {' '.join(tokens[:DEPTH])}"
    rest = tokens[DEPTH:]
    n = min(SEGMENTS, len(rest) // FIXED)
    cuts = [len(rest) * i // n for i in range(n + 1)] if n > 1 else []
    parts = [f"{leaf} {i} {' '.join(rest[a:b])}" for i, (a, b) in enumerate(pairwise(cuts)) if rest[a:b].count("<*>") * 2 < b - a]
    return [f"{leaf} * {' '.join(rest)}", *parts]


def passages(line: str, tokens: list[str] | None = None) -> list[tuple[int, str]]:
    """Sentences of a line, counted from 0, each with texts that make it a copy where they recur.

    That is the sentence itself, or for one of fewer than COPIED tokens, it and the tokens before or after it.
    """
    tokens = line.split() if tokens is None else tokens
    if len(tokens) < COPIED:
        return []
    found, end, at = [], 0, 0
    cuts = [m.end() for m in _SENTENCE_END.finditer(line)]
    if not cuts or cuts[-1] < len(line):
        cuts.append(len(line))
    single = " ".join(tokens) == line  # then spaces tell the number of tokens
    for i, cut in enumerate(cuts):
        start = end
        end += line.count(" ", at, cut) + (cut == len(line)) if single else len(line[at:cut].split())
        if end - start >= COPIED:
            found.append((i, line[at:cut].rstrip(" ") if single else " ".join(tokens[start:end])))
        elif end > start:
            if end >= COPIED:
                found.append((i, " ".join(tokens[end - COPIED : end])))
            if start + COPIED <= len(tokens):
                found.append((i, " ".join(tokens[start : start + COPIED])))
        at = cut
    return found


def _line_templates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, place, template, again`` of every line of every text.

    ``place`` is the number of the line from 0, or for a sentence, its number in the line more than the line's first
    character. The last two bits of a template tell its kind; ``again`` marks one that the text had before.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_hash", "place", "template", "again"]
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            at, places, found, again = [], [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                start, seen = 0, len(found)
                for line, content in enumerate((text or "").split("\n")):
                    kind = WHOLE
                    tokens = content.split()
                    for t in templates(content, tokens):
                        places.append(line)
                        found.append((digest(t) & ~3 | kind) - (1 << 63))
                        kind = SEGMENT
                    for k, t in passages(content, tokens):
                        places.append(start + k)
                        found.append((digest(t) & ~3 | PASSAGE) - (1 << 63))
                    start += len(content) + 1
                own = found[seen:]
                known = set(own)
                at += [i] * len(own)
                if len(known) == len(own):
                    again += [False] * len(own)
                else:
                    for t in own:
                        again.append(t not in known)
                        known.discard(t)
                if len(at) > 200_000 or i == batch.num_rows - 1:
                    rows = pa.array(at, pa.int32())
                    columns = [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(places, pa.int32()), pa.array(found, pa.int64()), pa.array(again, pa.bool_())]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    at, places, found, again = [], [], [], []

    source = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return source.mapInArrow(parse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash bigint, place int, template bigint, again boolean")


@F.arrow_udf(T.StringType())
def _rest(texts: pa.Array, lines: pa.Array, parts: pa.Array) -> pa.Array:
    """Texts without the given lines, and without sentences of others, both by their place."""
    out = []
    for text, gone, copied in zip(texts.to_pylist(), lines.to_pylist(), parts.to_pylist(), strict=True):
        if text is None or gone is None:
            out.append(text)
            continue
        whole, cut, kept, end = set(gone), sorted(copied, reverse=True), [], 0
        for i, line in enumerate(text.split("\n")):
            start, end = end, end + len(line) + 1
            places = set()
            while cut and cut[-1] < end:
                places.add(cut.pop() - start)
            if i not in whole and places:
                line = "".join(x for k, x in enumerate(_SENTENCE.split(line)) if k not in places).rstrip(" ")
                if not line:
                    continue
            if i not in whole:
                kept.append(line)
        out.append("\n".join(kept) if kept else None)
    return pa.array(out, pa.string())


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """``docs`` (``doc_id, text`` and others) without lines whose template recurs in ``min_docs`` documents or more.

    Sentences that are copied word by word go from the second document on, also from within lines. The first of a template's
    documents, by ``doc_id`` and text, keeps its line; so does the first that has all of a line that recurs, whatever
    else its parts are like. One copy of every text stays so. Adds ``n_dropped`` (int, replacing a
    column of that name), the lines that are gone in whole; the text of a document may become empty, its row stays. Null texts
    stay null, and rows that repeat an id and a text are one document.
    """
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kind = F.col("template").bitwiseAND(F.lit(3))
    enough = F.when(kind == SEGMENT, F.lit(min_docs)).otherwise(F.lit(2))
    lines = materialize(_line_templates(docs), "lines")
    # Most templates are found once; these go before any documents are compared.
    often = lines.where("not again").groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= enough).select("template")
    hits = materialize(lines.drop("again").join(small_side(often), "template"), "recurring").withColumn("doc", own)
    spread = hits.select("template", "doc").distinct().groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first"))
    found = hits.join(small_side(spread.where(F.col("n") >= enough)), "template")
    first, place = F.col("doc") == F.col("first"), F.col("place")
    recurs = (kind != PASSAGE) & (F.col("n") >= min_docs) & ~first
    gone = found.groupBy("doc").agg(
        F.collect_set(F.when(recurs, place)).alias("_gone"),
        F.collect_set(F.when((kind == WHOLE) & first, place)).alias("_first"),
        F.collect_set(F.when((kind == PASSAGE) & ~first, place)).alias("_parts"),
    )
    gone = gone.select(F.col("doc.doc_id").alias("_id"), F.col("doc.text_hash").alias("_text"), F.array_except("_gone", "_first").alias("_lines"), "_parts")
    gone = small_side(gone.where((F.size("_lines") > 0) | (F.size("_parts") > 0)))
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_text"]), "left")
    joined = joined.withColumn("_kept", _rest(docs["text"], "_lines", "_parts"))
    count = lambda text: F.when(text.isNull(), 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1)
    columns = [F.when(docs["text"].isNotNull(), F.coalesce("_kept", F.lit(""))).alias(c) if c == "text" else docs[c] for c in docs.columns if c != "n_dropped"]
    return joined.select(*columns, (count(docs["text"]) - count(F.col("_kept"))).cast("int").alias("n_dropped"))


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its recurring lines dropped: ``doc_id, text, n_dropped``."""
    return drop_recurring_lines(read_table(spark, root, "documents").select("doc_id", "text"))
