"""Lossless reader for the source system's CSV exports."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from giftwright.operators.grouping import union_all
from giftwright.session import run_concurrently
from giftwright.sources.files import Location
from giftwright.sources.schemas import SourceError, raw_schema, require_columns

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV file or directory with the table's declared schema. Empty fields become null.

    Spark maps CSV columns by position, so files are grouped by header and each group is read in its
    own column order. Undeclared columns are ignored, and a malformed row fails the read. Multiline
    values make files non-splittable (one task each), so deliver large tables as many files.
    """
    if not Location(spark, path).exists():
        raise SourceError(f"The export of {table} is missing: {path}")
    files = [unquote(uri) for uri in spark.read.text(path).inputFiles()]
    headers = run_concurrently(
        spark, lambda file: Location(spark, file).first_line(), files
    )
    files_by_header = defaultdict(list)
    for file, header in zip(files, headers, strict=True):
        if header:
            files_by_header[header].append(file)
    if not files_by_header:
        raise SourceError(f"The export of {table} has no header line: {path}")
    return union_all(
        _read_files_with_header(spark, table, *group)
        for group in files_by_header.items()
    )


def _read_files_with_header(
    spark: SparkSession, table: str, header: str, files: list[str]
) -> DataFrame:
    columns = next(csv.reader([header]))
    require_columns(table, columns, files[0])
    table_schema = raw_schema(table)
    file_schema = StructType(
        [
            table_schema[c] if c in table_schema.names else StructField(c, StringType())
            for c in columns
        ]
    )
    # An explicit line separator stops the parser from normalizing line breaks in quoted values.
    line_ending = header[len(header.rstrip("\r\n")) :] or "\n"
    reader = spark.read.schema(file_schema).options(**CSV_DIALECT)
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file) for file in files]
    df = reader.csv(escaped_paths, multiLine=True, lineSep=line_ending, mode="FAILFAST")
    return df.select(*table_schema.names)
