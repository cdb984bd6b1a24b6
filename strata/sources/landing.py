"""Parsers for delivered text files stored one physical line per row.

The landing tables hold ``drop_file, line_no, line[, received_at]``: every
line of every delivered file, untouched. The functions here turn those rows
into typed records under a declared schema and set aside every line that is
not a record (quarantine). They are pure column expressions over the input
DataFrame, so they work the same on a batch read and on a stream, push
column pruning down to the Parquet scan, and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import (
    csv_fields,
    csv_line_of,
    parse_int,
    parse_iso_date,
    parse_long,
    split_fields,
    strip_bom,
    strip_quotes,
    strip_trailing_cr,
)

LINE_KEY = ["drop_file", "line_no"]
DELIVERY_ORDER = ["received_at", "drop_file", "line_no"]

# Declared schema of one flight record: the 12 comma-separated fields of a
# delivered flight line, in file order.
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.DateType()),
        T.StructField("airline_id", T.LongType()),
        T.StructField("flight_number", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("airport", T.StringType()),
        T.StructField("departure_time", T.IntegerType()),
        T.StructField("departure_delay", T.LongType()),
        T.StructField("arrival_time", T.IntegerType()),
        T.StructField("delay", T.LongType()),
        T.StructField("air_time", T.LongType()),
        T.StructField("distance", T.LongType()),
        T.StructField("record_id", T.LongType()),
    ]
)
FLIGHT_FIELDS = [f.name for f in FLIGHT_SCHEMA.fields]
FLIGHT_ROW_COLUMNS = ["drop_file", "line_no", "received_at", *FLIGHT_FIELDS]
# Header text some flight files start with.
FLIGHT_HEADER = ",".join(FLIGHT_FIELDS)

# Declared schema of one delivered customer record (5 CSV fields).
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)
CUSTOMER_FIELDS = [f.name for f in CUSTOMER_SCHEMA.fields]
CUSTOMER_ROW_COLUMNS = ["drop_file", "line_no", "received_at", *CUSTOMER_FIELDS]
TRIPLE_FIELDS = ["customer_id", "customer_unique_id", "zip_code"]

QUARANTINE_COLUMNS = ["drop_file", "line_no", "line"]
# A whole customer line of exactly five CSV fields.
CUSTOMER_LINE = csv_line_of(5)


def _flight_field_exprs(fields: Column) -> dict[str, Column]:
    def at(i: int) -> Column:
        return F.get(fields, i)

    def upper_code(x: Column) -> Column:
        return F.upper(F.trim(x))

    return {
        "flight_date": parse_iso_date(at(0)),
        "airline_id": parse_long(at(1), allow_plus=False),
        "flight_number": parse_long(at(2), allow_plus=False),
        "origin": upper_code(at(3)),
        "airport": upper_code(at(4)),
        "departure_time": parse_int(at(5)),
        "departure_delay": parse_long(at(6), allow_plus=False),
        "arrival_time": parse_int(at(7)),
        "delay": parse_long(at(8), allow_plus=False),
        "air_time": parse_long(at(9), allow_plus=False),
        "distance": parse_long(at(10), allow_plus=False),
        "record_id": parse_long(at(11), allow_plus=False),
    }


# Shape of a flight line (one trailing carriage return removed): a
# yyyy-mm-dd date first, exactly 12 comma-separated fields, and fields 4 and
# 5 holding something other than spaces.
_ANY = r",[^,]*"
_NON_BLANK = r", *[^ ,][^,]*"
FLIGHT_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}" + _ANY * 2 + _NON_BLANK * 2 + _ANY * 7 + r"\z"


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Judge and type every flight line.

    A line (one trailing carriage return removed) is a flight row when it
    splits on commas into exactly 12 fields, field 1 is a valid
    ``yyyy-mm-dd`` date, field 12 is an integer and fields 4 and 5 are
    non-empty after trimming. Integer fields accept an optional minus sign
    and ASCII digits within 64 bits after trimming spaces; any other value
    becomes NULL and the row stays. Airport codes are trimmed and upper-cased.

    The judgement is one shape pattern plus two substring checks, so it
    stays cheap when a filter on it is evaluated ahead of the projection;
    the fields are split once, in the projection. Returns the input columns
    plus ``is_flight`` and the 12 typed fields.
    """
    text = strip_trailing_cr(F.col("line"))
    is_flight = (
        text.rlike(FLIGHT_SHAPE)
        & F.substring(text, 1, 10).try_cast("date").isNotNull()
        & parse_long(F.substring_index(text, ",", -1), allow_plus=False).isNotNull()
    )
    staged = lines.withColumn("is_flight", F.coalesce(is_flight, F.lit(False)))
    staged = staged.withColumn("_fields", split_fields(text))
    typed = _flight_field_exprs(F.col("_fields"))
    return staged.withColumns(typed).drop("_fields")


def check_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise ValueError(f"rows {df.schema.simpleString()} do not match {declared.simpleString()}")
    return df


FLIGHT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("drop_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *FLIGHT_SCHEMA.fields,
    ]
)
CUSTOMER_ROW_SCHEMA = T.StructType(
    [
        T.StructField("drop_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *CUSTOMER_SCHEMA.fields,
    ]
)


def flight_rows(lines: DataFrame) -> DataFrame:
    """Typed flight rows (see :func:`parse_flight_lines`), repeated deliveries kept."""
    return parse_flight_lines(lines).where("is_flight").select(*FLIGHT_ROW_COLUMNS)


def flight_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not flight rows: headers, blank, cut and over-long lines."""
    return parse_flight_lines(lines).where(~F.col("is_flight")).select(*QUARANTINE_COLUMNS)


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Judge every delivered customer line with quote-aware CSV parsing.

    A leading byte-order mark and one trailing carriage return are removed.
    Line 1 of each file is the header (``kind = 'header'``), lines then empty
    are ``'blank'``, lines of exactly 5 CSV fields are ``'row'`` and all
    others ``'quarantine'``. Fields keep their text exactly; an empty field
    is NULL. The kind is decided by one anchored pattern, so a filter on it
    does not re-run the field extraction.
    """
    text = strip_trailing_cr(strip_bom(F.col("line")))
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(text == "", "blank")
        .when(text.rlike(CUSTOMER_LINE), "row")
        .otherwise("quarantine")
    )
    staged = lines.withColumn("kind", kind).withColumn("_fields", csv_fields(text))
    values = {name: F.get(F.col("_fields"), i) for i, name in enumerate(CUSTOMER_FIELDS)}
    return staged.withColumns(values).drop("_fields")


def customer_rows(lines: DataFrame) -> DataFrame:
    """Customer rows of delivered customer files, copies kept."""
    return parse_customer_lines(lines).where(F.col("kind") == "row").select(*CUSTOMER_ROW_COLUMNS)


def customer_quarantine(lines: DataFrame) -> DataFrame:
    """Customer lines that are neither header, blank nor a 5-field row."""
    return parse_customer_lines(lines).where(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS)


def parse_trusted_lines(lines: DataFrame) -> DataFrame:
    """Split customer data lines the plain way used for the trusted layer.

    Data lines are all but line 1 of each file. One trailing carriage return
    is removed and lines then empty are skipped (``kind = 'blank'``). The rest
    split on every comma, ignoring quotes, and lose every double quote; lines
    of at least 5 fields give a triple of fields 1 to 3, untrimmed
    (``'triple'``), shorter ones are ``'quarantine'``.
    """
    data = lines.where(F.col("line_no") != 1)
    text = strip_trailing_cr(F.col("line"))
    at_least_five = text.rlike(r"\A(?:[^,]*,){4}")
    kind = F.when(text == "", "blank").when(at_least_five, "triple").otherwise("quarantine")
    staged = data.withColumn("kind", kind).withColumn("_fields", strip_quotes(split_fields(text)))
    values = {name: F.get(F.col("_fields"), i) for i, name in enumerate(TRIPLE_FIELDS)}
    return staged.withColumns(values).drop("_fields")


def trusted_triples(lines: DataFrame) -> DataFrame:
    """Unquoted (customer_id, customer_unique_id, zip_code) text triples with their line."""
    return (
        parse_trusted_lines(lines)
        .where(F.col("kind") == "triple")
        .select("drop_file", "line_no", "received_at", *TRIPLE_FIELDS)
    )


def trusted_quarantine(lines: DataFrame) -> DataFrame:
    """Customer data lines with fewer than 5 plain comma-separated fields."""
    return parse_trusted_lines(lines).where(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS)


# A saved dump line: a list literal of exactly three quoted strings, each in
# single or double quotes and holding no quote or backslash.
_ITEM = r"""(?:'([^'"\\]*)'|"([^'"\\]*)")"""
DUMP_LINE = r"\A\[" + _ITEM + r" *, *" + _ITEM + r" *, *" + _ITEM + r"\]\z"


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Judge saved list-literal dump lines; adds ``is_good`` and the three item texts."""
    text = strip_trailing_cr(F.col("line"))
    staged = lines.withColumn("_text", text)
    good = F.coalesce(F.col("_text").rlike(DUMP_LINE), F.lit(False))

    def item(i: int) -> Column:
        single = F.regexp_extract(F.col("_text"), DUMP_LINE, 2 * i + 1)
        double = F.regexp_extract(F.col("_text"), DUMP_LINE, 2 * i + 2)
        return F.when(good, F.concat(single, double))

    values = {name: item(i) for i, name in enumerate(TRIPLE_FIELDS)}
    return staged.withColumn("is_good", good).withColumns(values).drop("_text")


def dump_triples(lines: DataFrame) -> DataFrame:
    """Customer triples read from good dump lines, one per line."""
    return parse_dump_lines(lines).where("is_good").select("drop_file", "line_no", *TRIPLE_FIELDS)


def dump_quarantine(lines: DataFrame) -> DataFrame:
    """Dump lines that are not a list of three quoted strings."""
    return parse_dump_lines(lines).where(~F.col("is_good")).select(*QUARANTINE_COLUMNS)
