"""Positional and keyed projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions._cols import as_col


def select_positions(df: DataFrame, positions: list[int], array_column: str | None = None) -> DataFrame:
    """Keep fields by zero-based position, from the columns or from an array column."""
    if array_column is None:
        return df.select(*[df.columns[i] for i in positions])
    arr = as_col(array_column)
    return df.select(*[F.get(arr, i).alias(f"_{i}") for i in positions])


def drop_positions(df: DataFrame, positions: list[int]) -> DataFrame:
    """Remove fields by zero-based position, resolved against the original schema.

    A position beyond the last column raises, like deleting from a short row.
    """
    if positions and max(positions) >= len(df.columns):
        raise IndexError(f"position {max(positions)} is beyond {len(df.columns)} columns")
    names = [df.columns[i] for i in positions]
    return df.drop(*names)


def key_value_pairs(df: DataFrame, key: str, value: str, value_type: str = "bigint") -> DataFrame:
    """Project a key column and a typed value column (``key``, ``value``)."""
    return df.select(as_col(key).alias("key"), as_col(value).try_cast(value_type).alias("value"))


def key_by(df: DataFrame, key: str) -> DataFrame:
    """Pair each whole record with one of its fields: ``key`` and ``value`` (a struct)."""
    return df.select(as_col(key).alias("key"), F.struct(*df.columns).alias("value"))


def drop_key(df: DataFrame) -> DataFrame:
    """Keep only the record of a keyed pair, unnested back to columns."""
    return df.select("value.*")


def name_fields(df: DataFrame, array_column: str, schema: T.StructType | str) -> DataFrame:
    """Turn a positional array of text into named, typed columns.

    Text that does not fit the declared type becomes NULL.
    """
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    arr = as_col(array_column)
    return df.select(*[F.get(arr, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(st.fields)])
