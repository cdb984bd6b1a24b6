"""Sinks: rendering records as text lines, text files, catalog tables and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import csv_quote, fill_null_marker


def format_records(df: DataFrame, fmt: str = "csv", columns: list[str] | None = None) -> DataFrame:
    """Render each record as one text line in a ``value`` column.

    ``csv`` writes flat rows with standard quoting (inner quotes doubled,
    spaces kept, NULL as an empty field); ``json`` writes one JSON
    object per row and keeps nesting, so it suits nested records.
    """
    cols = columns or df.columns
    if fmt == "csv":
        options = {"nullValue": "", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        return df.select(F.to_csv(F.struct(*cols), options).alias("value"))
    if fmt == "json":
        return df.select(F.to_json(F.struct(*cols)).alias("value"))
    raise ValueError(f"unknown text format {fmt!r}")


def csv_line(columns: list, marker: str = "NULL"):
    """One CSV text line from columns: fields holding a comma or double quote
    are quoted with inner quotes doubled, and NULL is written as ``marker``."""
    parts = [F.coalesce(csv_quote(F.col(c).cast("string") if isinstance(c, str) else c.cast("string")), F.lit(marker)) for c in columns]
    return F.concat_ws(",", *parts)


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a single string column as sharded text files, one record per line."""
    if len(df.columns) != 1 or not isinstance(df.schema.fields[0].dataType, T.StringType):
        raise ValueError("write_text takes exactly one string column; use format_records first")
    df.write.mode(mode).text(path)


def _same_shape(actual: T.StructType, declared: T.StructType) -> bool:
    a = [(f.name, f.dataType) for f in actual.fields]
    d = [(f.name, f.dataType) for f in declared.fields]
    return a == d


def append_table(df: DataFrame, table: str, schema: T.StructType | str, location: str | None = None) -> None:
    """Append rows to a catalog table under a declared schema, creating it when missing.

    Column names and types must equal the declaration exactly, and an
    existing table must have been declared the same way; otherwise this
    raises before anything is written. Running it twice appends twice.
    """
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if not _same_shape(df.schema, declared):
        raise ValueError(f"rows {df.schema.simpleString()} do not match the declaration {declared.simpleString()} of {table}")
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        existing = spark.table(table).schema
        if not _same_shape(existing, declared):
            raise ValueError(f"table {table} is {existing.simpleString()}, not {declared.simpleString()}")
    writer = df.write.mode("append").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def persist_layer(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Save a storage layer and continue from the saved rows.

    The returned DataFrame reads the layer back, so later steps start from
    what was stored (and the lineage before it is cut).
    """
    spark = df.sparkSession
    if fmt == "text":
        write_text(df, path, mode)
        return spark.read.text(path)
    df.write.mode(mode).format(fmt).save(path)
    return spark.read.format(fmt).schema(df.schema).load(path)


__all__ = ["format_records", "csv_line", "write_text", "append_table", "persist_layer", "fill_null_marker"]
