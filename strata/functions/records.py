"""Struct and array helpers: flattening, unwrapping, concatenation and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions._cols import as_col


def flatten_struct(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten nested struct columns to any depth, joining names with ``sep``.

    Arrays and maps stay whole. Two flattened names that collide raise
    instead of silently overwriting each other.
    """
    out: list = []
    names: dict[str, str] = {}

    def walk(col, name: str, dtype, path: str) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(col.getField(f.name), f"{name}{sep}{f.name}", f.dataType, f"{path}.{f.name}")
            return
        if name in names:
            raise ValueError(f"flattened name {name!r} comes from both {names[name]} and {path}")
        names[name] = path
        out.append(col.alias(name))

    for f in df.schema.fields:
        walk(F.col(f"`{f.name}`"), f.name, f.dataType, f.name)
    return df.select(*out)


def first_element(df: DataFrame, columns: list[str] | None = None, lenient: bool = False) -> DataFrame:
    """Unwrap array columns to their first item.

    An empty array fails the job, as indexing an empty list would; with
    ``lenient`` it gives NULL instead.
    """
    targets = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    exprs = {}
    for c in targets:
        arr = F.col(c)
        if lenient:
            exprs[c] = F.get(arr, 0)
        else:
            exprs[c] = F.when(F.size(arr) > 0, F.get(arr, 0)).otherwise(
                F.raise_error(F.lit(f"empty list in column {c}"))
            )
    return df.withColumns(exprs)


def concat_arrays(df: DataFrame, first: str, second: str, out: str) -> DataFrame:
    """Append the second array to the first into ``out`` (copies kept); drop both inputs."""
    joined = F.concat(as_col(first), as_col(second))
    return df.withColumn(out, joined).drop(first, second)


def change_flags(df: DataFrame, label_column: str, kinds: list[str]) -> DataFrame:
    """One boolean column per kind, true only for the kind named by the label."""
    return df.withColumns({k: F.coalesce(as_col(label_column) == F.lit(k), F.lit(False)) for k in kinds})
