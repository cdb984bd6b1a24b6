"""Row filters and predicates as column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions._cols import as_col
from strata.functions.text import cast_strict, parse_long


def filter_positive(df: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Keep rows whose integer value is strictly above 0; NULL is dropped.

    With ``strict`` a value that is not an integer fails the job, as a plain
    ``int(x) > 0`` would; otherwise such text counts as missing.
    """
    c = as_col(column)
    value = cast_strict(c, "bigint") if strict else c.try_cast("bigint")
    return df.where(value > 0)


def filter_valid_int(df: DataFrame, column: str, allow_plus: bool = True) -> DataFrame:
    """Keep rows whose text reads as a 64-bit integer after trimming spaces."""
    return df.where(parse_long(as_col(column), allow_plus).isNotNull())


def reject_invalid_int(df: DataFrame, column: str, allow_plus: bool = True) -> DataFrame:
    """The complement of :func:`filter_valid_int`: rows set aside, NULL included."""
    return df.where(parse_long(as_col(column), allow_plus).isNull())


def filter_well_formed(df: DataFrame, fields_column: str, n: int) -> DataFrame:
    """Keep records whose field array has exactly ``n`` items."""
    return df.where(F.size(as_col(fields_column)) == n)
