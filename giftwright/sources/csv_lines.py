"""Line-level parsing and validation for gift CSV files that contain malformed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType

from giftwright.functions.parsing import parse_integer
from giftwright.operators.staging import cast_raw_column
from giftwright.sources.schemas import RAW_COLUMNS, ColumnKind

GIFT_COLUMNS = RAW_COLUMNS["gifts"]
ID_COLUMNS = [name for name, kind in GIFT_COLUMNS.items() if kind is ColumnKind.ID]
HEADER = ",".join(GIFT_COLUMNS)

LOADED = "loaded"
REJECTED_STATUSES = ("malformed", "bad_id")

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
LINE_PATTERN = (
    rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{{len(GIFT_COLUMNS) - 1}}}\z"
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each line and parse ``loaded`` lines into typed gift columns.

    Lines are parsed independently, so an unclosed quote cannot affect later lines. Only malformed
    structure or an invalid ID rejects a line; other unparseable values become null, as in staging.
    """
    line_text = col("line_text")
    split_lines = lines.withColumn("_fields", _fields(line_text)).withColumns(
        {
            name: expr(f"nullif(get(_fields, {i}), '')")
            for i, name in enumerate(GIFT_COLUMNS)
        }
    )

    has_bad_id = col("gift_id").isNull()
    for name in ID_COLUMNS:
        has_bad_id |= col(name).isNotNull() & parse_integer(name).isNull()
    status = (
        when(line_text.isNull() | (trim(line_text) == ""), "blank")
        .when(line_text == HEADER, "header")
        .when(~array_size("_fields").eqNullSafe(len(GIFT_COLUMNS)), "malformed")
        .when(has_bad_id, "bad_id")
        .otherwise(LOADED)
    )
    typed_columns = {
        name: (
            parse_integer(name)
            if kind is ColumnKind.ID
            else cast_raw_column(name, kind, StringType())
        )
        for name, kind in GIFT_COLUMNS.items()
    }
    is_loaded = col("status") == LOADED
    return split_lines.withColumn("status", status).select(
        *lines.columns,
        "status",
        *(when(is_loaded, value).alias(name) for name, value in typed_columns.items()),
    )


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if it contains quotes and is malformed."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({FIELD_PATTERN})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(LINE_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
