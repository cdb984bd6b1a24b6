"""Keyed aggregation, deduplication and whole-table verdicts.

Every aggregate here is a Spark hash or sort aggregate with a partial
(map-side) phase, so a key holding a large share of the rows is collapsed
inside each task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions._cols import as_col
from strata.functions.text import is_digits


def _keys(keys) -> list:
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def sum_per_key(df: DataFrame, keys, value: str, alias: str = "total") -> DataFrame:
    """Sum of ``value`` per key; NULL values are skipped."""
    return df.groupBy(*_keys(keys)).agg(F.sum(value).alias(alias))


def count_per_key(df: DataFrame, keys, alias: str = "count") -> DataFrame:
    """Number of rows per key, whatever the values hold."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(alias))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; NULLs compare equal."""
    return df.distinct()


def _pick(df: DataFrame, keys, order: list[str], largest: bool) -> DataFrame:
    keys = _keys(keys)
    key_names = [k for k in keys if isinstance(k, str)]
    rest = [c for c in df.columns if c not in key_names]
    ordering = F.struct(*[as_col(c) for c in order])
    pick = F.max_by if largest else F.min_by
    return df.groupBy(*keys).agg(pick(F.struct(*rest), ordering).alias("_row")).select(*keys, "_row.*")


def dedup_by_key(df: DataFrame, keys, order: list[str]) -> DataFrame:
    """Keep the first row per key, by ascending ``order``.

    ``order`` should make rows of a key distinct (for example a delivery
    position); then the survivor does not depend on partitioning. Done as a
    ``min_by`` aggregate, so hot keys are reduced map-side.
    """
    return _pick(df, keys, order, largest=False)


def last_by_key(df: DataFrame, keys, order: list[str]) -> DataFrame:
    """Keep the last row per key, by ascending ``order`` (the largest wins)."""
    return _pick(df, keys, order, largest=True)


def index_by_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Lookup from a key to its remaining fields; the last row by ``order`` wins.

    The lookup stays a distributed table, one row per key.
    """
    return last_by_key(df, key, order)


def all_digits(df: DataFrame, column: str) -> DataFrame:
    """One verdict for a whole table: is ``column`` all ASCII digits in every row?

    Returns one row ``all_digits, bad_rows``; an empty table gives true and 0.
    """
    bad = F.count_if(~is_digits(as_col(column)))
    return df.agg(F.coalesce(bad, F.lit(0)).alias("bad_rows")).select(
        (F.col("bad_rows") == 0).alias("all_digits"), F.col("bad_rows").cast("bigint")
    )
