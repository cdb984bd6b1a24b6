"""Line-first quality rules: clean a document line by line, then judge what is left.

Every line is held against punctuation, navigation and boilerplate rules;
lines that fail are removed, and a document that loses too much of its text that
way is rejected. Rules on the whole document (length, repeated word windows)
come first. Everything is a column expression of one row, so a table is judged in
one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import bound, gram_hashes
from strata.session import read_table

#: ASCII white space, and its complement for a test.
SPACE, NOT_SPACE = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
#: What ends a line of prose, in its last four characters: quotes and brackets may follow.
LINE_END = r"[.!?:;,…。！？।॥؟؛۔]"
#: Signs that separate the items of a menu or a trail of links.
SEPARATOR = r"[|»›·•>]"
#: Phrases of page furniture rather than of text.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|enable javascript|javascript is (?:disabled|required)|uses? cookies|accept (?:all )?cookies"
    r"|cookie (?:policy|settings)|privacy policy|terms of (?:use|service)|lorem ipsum|(?:click|tap) here|read more|sign (?:in|up)"
    r"|log ?in|subscribe (?:to|now)|share (?:on|this)|back to top|skip to content)\b"
)

#: Words in a window that counts as repeated when a text holds it twice; a power of two.
WINDOW = 8


def _repeated_words(words: Column, hashes: Column) -> Column:
    """Number of words inside windows that occur at least twice in ``words``.

    ``hashes`` has the hash of every window. They are sorted with their
    positions only where two are equal.
    """

    def starts(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda w, i: F.coalesce(F.get(ordered, i - 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["h"] == w["h"], F.lit(False)),
        )
        return F.array_sort(F.transform(twice, lambda w: w["i"]))

    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    covered = F.aggregate(
        bound(ordered, starts),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda a, i: F.struct(
            (i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")
        ),
        lambda a: a["n"],
    )
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(F.lit(0).cast("bigint"))


def line_passes(line: Column, min_letters: float = 0.7) -> Column:
    """Whether a line reads as text: punctuated, no menu and no page furniture.

    A line without closing punctuation passes when it is long enough to be
    a wrapped or cut sentence (ten words). A menu has a separator for every
    three words or fewer. Boilerplate phrases only count in lines of up to 200
    characters. Letters, digits and white space must make up ``min_letters`` of
    the line.
    """
    words = F.size(F.split(F.btrim(line), SPACE))
    punctuated = F.substring(F.btrim(line), -4, 4).rlike(LINE_END) | (words >= 10)
    menu = line.rlike(SEPARATOR) & (F.regexp_count(line, F.lit(SEPARATOR)) * 3 >= words)
    furniture = (F.length(line) <= 200) & line.rlike(BOILERPLATE)
    signs = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+", ""))
    return punctuated & ~menu & ~furniture & (signs <= F.length(line) * (1 - min_letters))


def judge(
    docs: DataFrame,
    text: str = "text",
    name: str = "quality",
    min_words: int = 20,
    max_repeated: float = 0.3,
    max_loss: float = 0.5,
) -> DataFrame:
    """Add the column ``name``, a struct of measures and verdicts, to every row of ``docs``.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` measure the
    whole text, ``base_failed`` rejects texts under ``min_words`` words or with more
    than ``max_repeated`` of them in repeated windows, ``clean_text`` has the lines
    that pass :func:`line_passes` (and the blank lines between them), and ``kept``
    is false if ``base_failed``, or if more than ``max_loss`` of the characters outside
    white space went with the failing lines.

    A null text counts as empty and is rejected; repeated rows are judged
    alike, and all other columns stay as they are (one called ``name`` is
    replaced).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n")
    base = docs.withColumn(
        name, F.struct(F.array_remove(F.split(whole, SPACE), "").alias("words"), lines.alias("lines"))
    )
    words, lines = F.col(name)["words"], F.col(name)["lines"]
    n = F.size(words)
    inked = F.filter(lines, lambda x: x.rlike(NOT_SPACE))
    good = F.filter(lines, lambda x: ~x.rlike(NOT_SPACE) | line_passes(x))
    measured = base.withColumn(
        name,
        F.struct(
            n.cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            (F.size(inked) - F.size(F.array_distinct(inked))).cast("bigint").alias("n_dup_lines"),
            words.alias("words"),
            gram_hashes(words, WINDOW).alias("windows"),
            F.array_join(good, "\n").alias("clean_text"),
        ),
    )
    q = F.col(name)
    counted = measured.withColumn(
        name,
        F.struct(
            *(q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
            _repeated_words(q["words"], q["windows"]).alias("n_repeat_words"),
            F.length(F.regexp_replace(q["clean_text"], SPACE, "")).alias("clean_chars"),
            q["clean_text"].alias("clean_text"),
        ),
    )
    failed = (q["n_words"] < min_words) | (q["n_repeat_words"] > max_repeated * q["n_words"])
    return counted.withColumn(
        name,
        F.struct(
            *(q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            failed.alias("base_failed"),
            (~failed & (q["clean_chars"] >= (1 - max_loss) * q["word_chars"])).alias("kept"),
            q["clean_text"].alias("clean_text"),
        ),
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed and ``n_chars`` counted anew."""
    name = "quality"
    while name in docs.columns:
        name += "_"
    out = judge(docs, name=name).where(F.col(name)["kept"]).withColumn("text", F.col(name)["clean_text"])
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document: one row per row of ``documents``."""
    judged = judge(read_table(spark, root, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(f"quality.{c}" for c in names))
