"""Taking documents out of a table by id and text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.combine import small_side


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text are not in ``dropped`` (``doc_id, text_hash``), with all columns.

    ``text_hash`` is ``xxhash64(text)``; nulls equal nulls. The text is only
    shuffled if ``dropped`` is too large to broadcast.
    """
    out = small_side(dropped.select(F.col("doc_id").alias("_dropped_id"), F.col("text_hash").alias("_dropped_text")))
    same = docs["doc_id"].eqNullSafe(out["_dropped_id"]) & (F.xxhash64(docs["text"]) == out["_dropped_text"])
    return docs.join(out, same, "left_anti")
