"""Change points and versions along the delivery order, without per-key windows.

A window partitioned by a key holds all of that key's rows in one task; a key
re-delivered in a large share of all files would become one straggling task.
Deliveries come in files, so the order ``received_at, drop_file, line_no``
splits naturally in two levels: rows within one (key, file) group, ordered by
``line_no`` (bounded by the file's size), and files within one key, one row
per file (bounded by the number of files, not rows). Each level is an
ordinary window over bounded groups; the levels are joined on (key, file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def delivery_versions(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Versions of each key: a new version whenever its values change along the delivery order.

    ``rows`` holds ``key``, the ``values`` columns and ``received_at,
    drop_file, line_no`` (every line of a file shares ``received_at``). A row
    starts a version when its values differ, NULLs equal, from the previous
    row of the same key; an exact re-send starts none. Returns one row per
    version: ``key, version, valid_from, valid_to`` (the next version's
    start, NULL for the last) and the values.

    The input and the version starts each feed two branches (per-row and
    per-file), so both are stored once in the shared folder instead of
    being recomputed from the source per branch.
    """
    from strata.session import materialize

    rows = materialize(rows.select(key, *values, "received_at", "drop_file", "line_no"))
    v = F.struct(*values)
    # Starts inside a file: a row whose values differ from the row before it
    # in the same (key, file) group.
    in_file = Window.partitionBy(key, "drop_file").orderBy("line_no")
    prev_here = F.lag(v).over(in_file)
    inner = rows.select(key, "drop_file", "line_no", "received_at", v.alias("_v"), prev_here.alias("_prev")).where(
        F.col("_prev").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("_v"))
    )
    # Starts at a file boundary: the first row of a (key, file) group whose
    # values differ from the last row of the key's previous file (or that
    # has no previous file).
    per_file = rows.groupBy(key, "drop_file").agg(
        F.max("received_at").alias("received_at"),
        F.min_by(F.struct(F.col("line_no"), v.alias("_v")), F.col("line_no")).alias("_first"),
        F.max_by(v, F.col("line_no")).alias("_last"),
    )
    across = Window.partitionBy(key).orderBy("received_at", "drop_file")
    boundary = per_file.select(
        key, "drop_file", "received_at", "_first", F.lag("_last").over(across).alias("_prev")
    ).where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_first._v")))
    boundary = boundary.select(key, "drop_file", F.col("_first.line_no").alias("line_no"), "received_at", F.col("_first._v").alias("_v"))
    starts = materialize(inner.select(key, "drop_file", "line_no", "received_at", "_v").unionByName(boundary))
    # Number the starts: rank within the file plus the starts of earlier files.
    s_in_file = Window.partitionBy(key, "drop_file").orderBy("line_no")
    starts = starts.select(
        "*",
        F.row_number().over(s_in_file).alias("_n_here"),
        F.lead("received_at").over(s_in_file).alias("_next_here"),
    )
    counts = starts.groupBy(key, "drop_file").agg(F.count(F.lit(1)).alias("_cnt"), F.max("received_at").alias("_at"))
    s_across = Window.partitionBy(key).orderBy("_at", "drop_file")
    counts = counts.select(
        key,
        "drop_file",
        F.coalesce(F.sum("_cnt").over(s_across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_at").over(s_across).alias("_next_file"),
    )
    numbered = starts.join(counts, [key, "drop_file"])
    return numbered.select(
        key,
        (F.col("_offset") + F.col("_n_here")).cast("int").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.col("_next_here"), F.col("_next_file")).alias("valid_to"),
        *[F.col(f"_v.{c}").alias(c) for c in values],
    )


def consecutive_pairs(versions: DataFrame, key: str, column: str) -> DataFrame:
    """``from_<column>`` and ``to_<column>`` for each pair of consecutive versions of a key.

    An equi-join of version n with version n+1 on (key, version): each
    (key, version) is unique, so no key's versions gather in one task.
    """
    before = versions.select(key, (F.col("version") + 1).alias("version"), F.col(column).alias(f"from_{column}"))
    after = versions.select(key, "version", F.col(column).alias(f"to_{column}"))
    return before.join(after, [key, "version"])
