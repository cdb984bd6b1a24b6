"""Snapshot comparison: change labels, flags, merged row lists and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.records import change_flags, concat_arrays
from strata.operators.combine import cogroup

# Change kinds, in the order they are tested; 'suprime' marks an unchanged key.
UNCHANGED, DELETE, INSERT, UPDATE = "suprime", "delete", "insert", "update"
CHANGE_KINDS = [UNCHANGED, INSERT, UPDATE, DELETE]


def change_label(incoming: Column, current: Column) -> Column:
    """Label from the sorted row arrays of one key; the first match wins.

    Equal arrays (as multisets, NULL fields equal) are unchanged; an empty
    incoming side is a delete; an empty current side an insert; else update.
    """
    return (
        F.when(incoming.eqNullSafe(current), F.lit(UNCHANGED))
        .when(F.size(incoming) == 0, F.lit(DELETE))
        .when(F.size(current) == 0, F.lit(INSERT))
        .otherwise(F.lit(UPDATE))
    )


def classify_changes(
    incoming: DataFrame, current: DataFrame, keys: list[str], incoming_tag: str = "data1", current_tag: str = "data2"
) -> DataFrame:
    """Co-group two snapshots by key and label every key present on either side.

    Returns the keys, both sorted row arrays and ``change``.
    """
    grouped = cogroup({incoming_tag: incoming, current_tag: current}, keys)
    return grouped.withColumn("change", change_label(F.col(incoming_tag), F.col(current_tag)))


def change_report(classified: DataFrame, incoming_tag: str = "data1", current_tag: str = "data2") -> DataFrame:
    """Add one boolean flag per change kind and join both row lists into ``rows``."""
    flagged = change_flags(classified, "change", CHANGE_KINDS)
    return concat_arrays(flagged, incoming_tag, current_tag, "rows")


def upsert_by_key(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows replace all current rows of their key; other current rows stay.

    Keys are matched NULL-safely. Applying the same incoming rows again gives
    the same result.
    """
    cond = [current[k].eqNullSafe(incoming[k]) for k in keys]
    kept = current.join(incoming.select(*keys).distinct(), on=cond, how="left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def _label_from_counts(same: Column, n_incoming: Column, n_current: Column) -> Column:
    return (
        F.when(same, F.lit(UNCHANGED))
        .when(n_incoming == 0, F.lit(DELETE))
        .when(n_current == 0, F.lit(INSERT))
        .otherwise(F.lit(UPDATE))
    )


def change_labels_tagged(tagged: DataFrame, keys: list[str], values: list[str], incoming: Column) -> DataFrame:
    """Change label per key from rows tagged incoming (``incoming`` true) or current.

    Exact multiset comparison without gathering rows: rows are counted per
    key, row value and side, then per key the sides are equal when every row
    value has the same count on both. Both steps are aggregates with a
    map-side phase, so a key with very many rows or copies is reduced
    before any shuffle. Returns ``keys`` and ``change``.
    """
    side = tagged.select(
        *keys,
        F.struct(*values).alias("_row"),
        F.when(incoming, 1).otherwise(0).alias("_i"),
        F.when(incoming, 0).otherwise(1).alias("_c"),
    )
    per_row = side.groupBy(*keys, "_row").agg(F.sum("_i").alias("_ni"), F.sum("_c").alias("_nc"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_ni").alias("_ni"), F.sum("_nc").alias("_nc"), F.bool_and(F.col("_ni") == F.col("_nc")).alias("_same")
    )
    return per_key.select(*keys, _label_from_counts(F.col("_same"), F.col("_ni"), F.col("_nc")).alias("change"))


def change_labels(incoming: DataFrame, current: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Change label per key between two tables, see :func:`change_labels_tagged`."""
    cols = [*keys, *values]
    tagged = incoming.select(*cols, F.lit(True).alias("_inc")).unionByName(current.select(*cols, F.lit(False).alias("_inc")))
    return change_labels_tagged(tagged, keys, values, F.col("_inc"))
