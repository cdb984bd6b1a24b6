"""Column expressions on arrays of words that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def windowed(values: Column, steps: tuple[int, ...], join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over every full window of consecutive values.

    Each step joins what is there with what stands that many places on, so steps
    (1, 2, 4) cover windows of eight and (1, 2, 2) windows of six; overlaps must not
    matter to ``join``.
    """

    def joined(step: int) -> Callable[[Column], Column]:
        return lambda v: F.transform(v, lambda x, i: join(x, F.get(v, i + step)))

    out = values
    for step in steps:
        out = bound(out, joined(step))
    return bound(out, lambda v: F.slice(v, 1, F.greatest(F.size(v) - sum(steps), F.lit(0))))


def gram_hashes(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, a power of two."""
    steps = tuple(1 << k for k in range(size.bit_length() - 1))
    return windowed(F.transform(words, lambda w: F.xxhash64(w)), steps, lambda a, b: F.xxhash64(a, b))
