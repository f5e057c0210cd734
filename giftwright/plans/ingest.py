"""Jobs that ingest CSV files into the warehouse."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, length, when

from giftwright.functions.arithmetic import sum_or_zero
from giftwright.operators.grouping import aggregate, union_all
from giftwright.session import run_concurrently
from giftwright.sources.csv_exports import read_csv_export
from giftwright.sources.csv_lines import (
    GIFT_COLUMNS,
    LOADED,
    REJECTED_STATUSES,
    classify_lines,
)
from giftwright.sources.raw import RawTables
from giftwright.sources.schemas import SOURCE_TABLES, SourceError
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Warehouse


def ingest_csv_exports(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load ``<source>/<table>.csv`` into the five raw tables, and return their control totals.

    All five tables are replaced atomically. The destination can be the source of a refresh.
    """
    exports = {t: read_csv_export(spark, f"{source}/{t}.csv", t) for t in SOURCE_TABLES}

    def load_table(table: str) -> DataFrame:
        try:
            return transaction.replace(table, exports[table])
        except Py4JJavaError as error:
            if "MALFORMED_RECORD_IN_PARSING" in str(error):
                raise SourceError(
                    f"The export of {table} in {source} has a damaged row"
                ) from error
            raise

    with Warehouse(spark, destination).transaction() as transaction:
        loaded = run_concurrently(spark, load_table, exports)
    return profile_columns(dict(zip(exports, loaded, strict=True)))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and characters per column for source reconciliation."""
    unpivoted = []
    for table, df in tables.items():
        stack_args = ", ".join(
            f"'{name}', CAST(`{name}` AS STRING)" for name in df.columns
        )
        unpivoted.append(
            df.selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(df.columns)}, {stack_args}) AS (column_name, value)",
            )
        )
    group_keys = ["table_name", "column_name"]
    value_counts = aggregate(
        union_all(unpivoted), [*group_keys, "value"], copies=count("*")
    )

    values_sql = ", ".join(
        f"('{t}', '{name}')" for t, df in tables.items() for name in df.columns
    )
    all_columns = value_counts.sparkSession.sql(f"VALUES {values_sql}").toDF(
        *group_keys
    )
    return aggregate(
        union_all([value_counts, all_columns]),
        group_keys,
        row_count=sum_or_zero("copies"),
        null_count=sum_or_zero("copies", isnull("value")),
        distinct_count=count("value"),
        total_chars=sum_or_zero(length("value") * col("copies")),
    )


def gift_csv_quarantine(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load valid gift CSV lines and quarantine invalid ones with a rejection reason.

    Writes ``delivered_gifts`` and ``quarantined_gift_lines``, and returns every line's status.
    """
    is_rejected = col("status").isin(*REJECTED_STATUSES)
    classified = classify_lines(RawTables(spark, source)["gift_csv_lines"])
    lines = materialize(
        classified.withColumn("line_text", when(is_rejected, col("line_text")))
    )
    outputs = {
        "delivered_gifts": lines.filter(col("status") == LOADED).select(*GIFT_COLUMNS),
        "quarantined_gift_lines": lines.filter(is_rejected).selectExpr(
            "line_id", "file_name", "line_no", "status AS reason", "line_text"
        ),
    }
    with Warehouse(spark, destination).transaction() as transaction:
        run_concurrently(
            spark, lambda output: transaction.replace(*output), outputs.items()
        )
    return lines.select("line_id", "status", *GIFT_COLUMNS)
