"""Column expressions for cleaning delivered text.

Every function here takes and returns a ``Column`` and compiles to built-in
Spark expressions, so it stays inside whole-stage code generation and runs on
every executor without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._cols import as_col

# Exact-match patterns. Java regex, so ``\A``/``\z`` anchor the whole string
# (``$`` would also accept a trailing line feed).
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
MINUS_INTEGER = r"\A-?[0-9]+\z"
DIGITS_ONLY = r"\A[0-9]+\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# One CSV field: either a fully double-quoted field (doubled quotes inside)
# followed by a comma or the end, or a run of non-comma characters that does
# not start with a quote. The possessive loop keeps fields of any length off the
# matcher's stack.
CSV_FIELD_BODY = r'(?:"(?:[^"]|"")*+"(?=,|\z)|(?!")[^,]*)'
CSV_FIELD = ",(" + CSV_FIELD_BODY[3:-1] + ")"


def csv_line_of(n: int) -> str:
    """Pattern matching a whole CSV line of exactly ``n`` fields."""
    return r"\A" + CSV_FIELD_BODY + ("," + CSV_FIELD_BODY) * (n - 1) + r"\z"


def strip_trailing_cr(c) -> Column:
    """Remove one carriage return at the very end of a line (substring, no regex)."""
    x = as_col(c)
    return F.when(x.endswith("\r"), x.substr(F.lit(1), F.length(x) - 1)).otherwise(x)


def strip_bom(c) -> Column:
    """Remove a UTF-8 byte-order mark at the start of a line (substring, no regex)."""
    x = as_col(c)
    return F.when(x.startswith("\ufeff"), x.substr(F.lit(2), F.length(x))).otherwise(x)


def split_fields(c, delimiter: str = ",") -> Column:
    """Split on every occurrence of a literal delimiter, ignoring quotes.

    Empty fields, trailing ones included, are kept, so ``"a,,b,"`` gives four
    fields.
    """
    import re

    return F.split(as_col(c), re.escape(delimiter), -1)


def strip_quotes(arr) -> Column:
    """Delete every double quote from every element of a string array."""
    return F.transform(as_col(arr), lambda x: F.translate(x, '"', ""))


def csv_fields(c) -> Column:
    """Quote-aware split of one CSV line into an array of field texts.

    Fields are separated by commas and may be enclosed in double quotes; a
    doubled quote inside quotes stands for one quote, and commas inside
    quotes belong to the field. Enclosing quotes are removed and an empty
    field becomes NULL. An empty line gives an empty array.
    """
    line = as_col(c)
    # A comma before the line gives every field one, so that none is matched as empty text.
    raw = F.when(line == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    )

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        v = F.when(quoted, inner).otherwise(x)
        return F.when(v != "", v)

    return F.transform(raw, unquote)


def parse_long(c, allow_plus: bool = True) -> Column:
    """Read text as a 64-bit integer after trimming spaces, else NULL.

    Accepts an optional sign (``+`` only when ``allow_plus``) followed by
    ASCII digits; values outside the 64-bit range give NULL. Unlike a plain
    cast, decimals, exponents, inner spaces and other white space are
    rejected. The pattern guard comes first because a failing cast is far
    costlier than a failing match.
    """
    t = F.trim(as_col(c))
    pattern = SIGNED_INTEGER if allow_plus else MINUS_INTEGER
    return F.when(t.rlike(pattern), t.try_cast("bigint"))


def parse_int(c) -> Column:
    """Like :func:`parse_long` without ``+``, narrowed to 32 bits (NULL beyond)."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(MINUS_INTEGER), t.try_cast("int"))


def is_long_text(c, allow_plus: bool = True) -> Column:
    """True when :func:`parse_long` gives a value; never NULL."""
    return F.coalesce(parse_long(c, allow_plus).isNotNull(), F.lit(False))


def parse_iso_date(c) -> Column:
    """Read exact ``yyyy-mm-dd`` text as a date; other text or impossible dates give NULL."""
    x = as_col(c)
    return F.when(x.rlike(ISO_DATE), x.try_cast("date"))


def is_digits(c) -> Column:
    """True for non-empty text made only of ASCII digits; NULL input gives False."""
    return F.coalesce(as_col(c).rlike(DIGITS_ONLY), F.lit(False))


def cast_strict(c, data_type: str) -> Column:
    """Cast that fails the job on text that is not a value of the type.

    Uses ANSI cast semantics regardless of the session setting, matching a
    plain ``int(x)`` in the source scripts: bad input is an error, not NULL.
    """
    x = as_col(c)
    ok = x.try_cast(data_type)
    return F.when(x.isNull() | ok.isNotNull(), ok).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot cast to {data_type}: "), x.cast("string")))
    )


def fill_null_marker(c, marker: str = "NULL") -> Column:
    """Render a value as text, writing ``marker`` for NULL."""
    return F.coalesce(as_col(c).cast("string"), F.lit(marker))


def normalize_upper(c) -> Column:
    """Trim spaces and upper-case; empty text becomes NULL."""
    t = F.upper(F.trim(as_col(c)))
    return F.when(t != "", t)


def _accent_fold_table() -> tuple[str, str]:
    """Derive a translate table mapping each precomposed BMP character to its
    base letter: the canonical decomposition (NFD) with combining marks
    removed. Characters that decompose to marks only map to nothing (deleted
    by ``translate``); those decomposing to several base letters, which only
    Korean syllables do, are left to :func:`split_hangul`."""
    import unicodedata

    one_from, one_to, gone = [], [], []
    for cp in range(0xA0, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(x for x in nfd if not unicodedata.category(x).startswith("M"))
        if len(base) == 1:
            one_from.append(ch)
            one_to.append(base)
        elif not base:
            gone.append(ch)
    return "".join(one_from + gone), "".join(one_to)


_FOLD_FROM, _FOLD_TO = _accent_fold_table()


# Letters of composed Korean syllables: leads, vowels and tails, in the order of the syllables' code points.
_HANGUL = ["".join(map(chr, range(a, b))) for a, b in ((0x1100, 0x1113), (0x1161, 0x1176), (0x11A8, 0x11C3))]


def split_hangul(c) -> Column:
    """Text with composed Korean syllables written as their letters (canonical decomposition)."""
    x = as_col(c)

    def letters(char: Column) -> Column:
        at = F.ascii(char) - 0xAC00
        lead, vowel, tail = (F.lit(t) for t in _HANGUL)
        split = F.concat(
            F.substr(lead, F.floor(at / 588).cast("int") + 1, F.lit(1)),
            F.substr(vowel, F.floor(at % 588 / 28).cast("int") + 1, F.lit(1)),
            F.when(at % 28 > 0, F.substr(tail, at % 28, F.lit(1))).otherwise(""),
        )
        return F.when(char.between("\uac00", "\ud7a3"), split).otherwise(char)

    return F.when(x.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(x, ""), letters), "")).otherwise(x)


def fold_city(c) -> Column:
    """Canonical key for a place name.

    Canonical decomposition with combining marks removed, lower-cased,
    trimmed, and inner runs of white space collapsed to one space. Case,
    accents, composed or decomposed form and spacing never change the key.
    Precomposed letters are folded with a translate table and stray
    combining marks removed, which together equal decomposing and dropping
    the marks. Korean syllables are split into their letters.
    """
    x = split_hangul(F.translate(as_col(c), _FOLD_FROM, _FOLD_TO))
    x = F.regexp_replace(x, r"\p{M}+", "")
    x = F.lower(x)
    x = F.regexp_replace(x, r"(?U)\s+", " ")
    return F.regexp_replace(x, r"\A | \z", "")


def csv_quote(c) -> Column:
    """Render text as one CSV field: quoted, with inner quotes doubled, when it holds a comma or quote."""
    x = as_col(c)
    needs = x.contains(",") | x.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(x)
