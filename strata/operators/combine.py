"""Unions and co-grouping of several inputs by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """N-way union by column name that keeps duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def cogroup(inputs: dict[str, DataFrame], keys: list[str], sort: bool = True) -> DataFrame:
    """Full outer grouping of tagged inputs by key, in one shuffle.

    One row per key present in any input, with one array column per tag
    holding that input's rows (the non-key columns as a struct); an input
    without the key gives an empty array, never NULL. Every input row lands
    in exactly one array, NULL values and copies included. Arrays are sorted
    so results do not depend on partitioning.

    All inputs are unioned with a tag and grouped once, instead of joining
    pairwise. Note that each key's rows are gathered into arrays: aggregate
    first where the rows themselves are not needed.
    """
    tags = list(inputs)
    row_types = {}
    parts = {}
    for tag, df in inputs.items():
        values = [c for c in df.columns if c not in keys]
        row = F.struct(*values)
        parts[tag] = (df, row)
        row_types[tag] = df.select(row.alias("r")).schema["r"].dataType
    tagged = []
    for tag, (df, row) in parts.items():
        cols = [F.col(k) for k in keys]
        for other in tags:
            cols.append((row if other == tag else F.lit(None).cast(row_types[other])).alias(f"_r_{other}"))
        tagged.append(df.select(*cols))
    union = reduce(lambda a, b: a.unionByName(b), tagged)
    aggs = []
    for tag in tags:
        rows = F.collect_list(f"_r_{tag}")
        aggs.append((F.sort_array(rows) if sort else rows).alias(tag))
    return union.groupBy(*keys).agg(*aggs)


def cogroup_tagged(df: DataFrame, tag_column: str, tags: dict[str, object], keys: list[str], values: list[str]) -> DataFrame:
    """Co-group the tagged slices of one table in a single scan and shuffle.

    ``tags`` maps each output array name to the value of ``tag_column``
    selecting its rows (for example two snapshot dates). Same result shape as
    :func:`cogroup`: one row per key present in any slice, one sorted array
    of ``values`` structs per tag, empty when the slice lacks the key.
    """
    selected = df.where(F.col(tag_column).isin(list(tags.values())))
    row = F.struct(*values)
    aggs = [
        F.sort_array(F.collect_list(F.when(F.col(tag_column) == F.lit(v), row))).alias(name) for name, v in tags.items()
    ]
    return selected.groupBy(*keys).agg(*aggs)


def small_side(small: DataFrame, max_rows: int = 200_000, max_bytes: int = 32 << 20) -> DataFrame:
    """Store a derived table in the shared folder, marked for broadcast only if it is proven small.

    Both its rows and their size as text are counted; a table beyond either
    bound is returned without the mark, so a join with it shuffles, and
    adaptive execution splits skewed partitions.
    """
    from strata.session import materialize

    stored = materialize(small)
    size = F.sum(F.octet_length(F.to_json(F.struct(*(F.col(f"`{c}`") for c in stored.columns)))))
    rows, held = stored.agg(F.count(F.lit(1)), size).first()
    return F.broadcast(stored) if rows <= max_rows and (held or 0) <= max_bytes else stored


def join_small(
    big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = 200_000, max_bytes: int = 32 << 20
) -> DataFrame:
    """Join ``big`` with a derived table that is usually small, which is broadcast only when proven small.

    Within the bounds of :func:`small_side`, ``big`` is never shuffled.
    """
    return big.join(small_side(small, max_rows, max_bytes), on, how)
