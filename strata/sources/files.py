"""File sources: text lines, header-skipping text, CSV, list-literal lines and inline values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata.operators.combine import join_small
from strata.session import materialize

#: Folder beside delivered files that records when each one landed.
LANDED = "_landed"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the text files at ``path``."""
    return spark.read.text(path)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows ``drop_file, line_no, line, received_at`` of all text files below ``folder``.

    ``drop_file`` is the path below the folder. Only a line feed ends a line; everything
    else stays, but for a byte-order mark at the start of a file. ``received_at`` comes
    from the Parquet table ``<folder>/_landed`` (``drop_file, received_at``), or is the file's
    modification time where that has none.

    A large file is read by several tasks. Each split keeps the order of its
    lines, so a line's number is its place in the split after the lines of
    the splits before it; only one row a split is gathered to add those up.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    base = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    full = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    scan = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n").select(
        F.substring(full, len(base.rstrip("/")) + 2, 1 << 30).alias("drop_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("_modified"),
    )
    lines = materialize(scan, "lines")
    splits = lines.groupBy("drop_file", "_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("drop_file").orderBy("_start")) - F.col("_n")
    splits = splits.select("drop_file", "_start", (F.col("_first") - before).alias("_zero"))
    try:
        landed = spark.read.schema("drop_file string, received_at timestamp_ntz").parquet(f"{folder.rstrip('/')}/{LANDED}")
    except AnalysisException:
        landed = spark.createDataFrame([], "drop_file string, received_at timestamp_ntz")
    numbered = join_small(lines, splits.join(landed, "drop_file", "left"), ["drop_file", "_start"])
    line_no = (F.col("_at") - F.col("_zero") + 1).cast("int")
    return numbered.select("drop_file", line_no.alias("line_no"), "line", F.coalesce("received_at", "_modified").alias("received_at"))


def load_landing(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Store the landing rows of the files below ``folder`` as the Parquet table ``out``, and read it back."""
    rows = read_landing(spark, folder)
    rows.write.mode("overwrite").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def _drop_leading_lines(n: int):
    def run(batches):
        import pyarrow as pa

        seen: dict = {}
        for batch in batches:
            meta = batch.select(["_path", "_start"]).to_pandas()
            first_split = (meta["_start"] == 0).to_numpy()
            keep = ~first_split
            if first_split.any():
                heads = meta.loc[first_split, "_path"]
                before = heads.map(lambda p: seen.get(p, 0)).to_numpy()
                position = heads.groupby(heads, sort=False).cumcount().to_numpy() + before
                keep[first_split] = position >= n
                for path, count in heads.value_counts().items():
                    seen[path] = seen.get(path, 0) + int(count)
            yield batch.filter(pa.array(keep)).select(["value"])

    return run


def read_lines_skip_header(spark: SparkSession, path: str, n: int = 1) -> DataFrame:
    """Text lines without the first ``n`` lines of every file.

    A text scan yields each file split in order inside one task, so the
    first lines of a file are the first rows of the split starting at
    offset 0. They are dropped per partition in Arrow batches, with no
    shuffle and no second scan; blank lines and all other lines are kept.
    """
    scan = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
    )
    return scan.mapInArrow(_drop_leading_lines(n), "value string")


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True, corrupt: str = "corrupt_line"
) -> DataFrame:
    """Quote-aware CSV scan under a declared schema (no inference).

    Double quotes enclose fields and a doubled quote inside stands for one. The
    column ``corrupt`` has the text of a line that does not fit the schema, and
    is null for records, so that such lines can be told apart and set aside.
    """
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    declared = T.StructType([*declared.fields, T.StructField(corrupt, T.StringType())])
    return spark.read.csv(
        path, schema=declared, header=header, quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=corrupt
    )


def read_list_literals(spark: SparkSession, path: str) -> DataFrame:
    """Read lines shaped like ``['a', 'b', 'c']`` into three string columns.

    Lines that are not such a list go to quarantine: the result has
    ``is_good`` and the line text, see :func:`strata.sources.landing.parse_dump_lines`.
    """
    from strata.sources.landing import parse_dump_lines

    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("drop_file"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line")
    )
    return parse_dump_lines(lines)


def from_values(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """A table from inline values under a declared schema."""
    return spark.createDataFrame(list(rows), schema=schema)
