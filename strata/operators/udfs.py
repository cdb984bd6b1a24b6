"""Running a user's own Python over a table.

These are the slow path: prefer the column expressions elsewhere in the
package. When Python is needed, rows travel to Python workers in Arrow
batches, never one JVM call per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_rows(df: DataFrame, fn: Callable, return_type: T.DataType | str, columns: list[str], alias: str) -> DataFrame:
    """Add ``alias`` = ``fn(*columns)`` for every row (an Arrow-batched Python UDF)."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(alias, udf(*[F.col(c) for c in columns]))


def filter_rows(df: DataFrame, predicate: Callable[..., bool], columns: list[str]) -> DataFrame:
    """Keep the rows for which ``predicate(*columns)`` is true."""
    udf = F.udf(lambda *xs: bool(predicate(*xs)), T.BooleanType(), useArrow=True)
    return df.where(udf(*[F.col(c) for c in columns]))


def flat_map_rows(
    df: DataFrame, fn: Callable[[dict], Iterable[dict] | None], schema: T.StructType | str
) -> DataFrame:
    """Zero or more output rows per input row from ``fn(row)`` (a list, a generator or ``None``).

    Runs per partition on Arrow batches with ``mapInArrow``; output rows are
    dicts matching ``schema``.
    """
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return df.mapInArrow(_flat_mapper(lambda: None, lambda _state, row: fn(row), out_schema), out_schema)


def map_with_setup(
    df: DataFrame,
    setup: Callable[[], object],
    fn: Callable[[object, dict], Iterable[dict] | None],
    schema: T.StructType | str,
) -> DataFrame:
    """Like :func:`flat_map_rows`, with ``setup()`` run once per task before its rows.

    The value ``setup`` returns (a compiled pattern, a lookup table, a
    client) is passed to ``fn(state, row)``. It is per task, not global.
    """
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return df.mapInArrow(_flat_mapper(setup, fn, out_schema), out_schema)


def _flat_mapper(setup, fn, out_schema: T.StructType):
    names = [f.name for f in out_schema.fields]

    def run(batches):
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)
        state = setup()
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                produced = fn(state, row)
                if produced:
                    out.extend(produced)
            columns = {n: [r.get(n) for r in out] for n in names}
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return run
