"""Staging: cast and rename the columns of each export. No rows are dropped, merged or repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import DataType, StringType

from giftwright.functions import lifecycle
from giftwright.functions.parsing import (
    prevent_inlining,
    parse_boolean,
    parse_integer,
    parse_timestamp,
)
from giftwright.settings import Settings
from giftwright.sources.schemas import RAW_COLUMNS, ColumnKind


def cast_raw_column(name: str, kind: ColumnKind, source_type: DataType) -> Column:
    """Cast a raw column to its staging type, whether it is a string or already typed."""
    is_string = isinstance(source_type, StringType)
    match kind:
        case ColumnKind.TIME | ColumnKind.EXPORT_TIME:
            return parse_timestamp(name) if is_string else col(name).cast("timestamp")
        case ColumnKind.INTEGER if is_string:
            return parse_integer(name)
        case ColumnKind.INTEGER:
            return when(col(name) % 1 == 0, col(name).try_cast("long"))
        case ColumnKind.FLAG:
            return parse_boolean(name) if is_string else col(name).cast("boolean")
        case ColumnKind.LABEL:
            return expr(f"lower(`{name}`)")
        case ColumnKind.ID if not is_string:
            return expr(f"CAST(`{name}` AS BIGINT)")
        case _:
            return expr(f"CAST(`{name}` AS STRING)")


def cast_raw_table(raw: DataFrame, table: str) -> DataFrame:
    """Select and cast an export's declared columns, in schema order."""
    return raw.select(
        [
            cast_raw_column(name, kind, raw.schema[name].dataType).alias(name)
            for name, kind in RAW_COLUMNS[table].items()
        ]
    )


def stage_companies(companies: DataFrame) -> DataFrame:
    """Stage customer accounts, lowercasing industry and plan."""
    return cast_raw_table(companies, "companies").withColumnsRenamed(
        {"name": "company_name", "created_at": "company_created_at"}
    )


def stage_users(users: DataFrame) -> DataFrame:
    """Stage users. The creation timestamp is kept, but is not a reliable signup time."""
    return cast_raw_table(users, "users").withColumnRenamed(
        "created_at", "user_created_at"
    )


def stage_batches(batches: DataFrame) -> DataFrame:
    """Stage gift batches (one per send action), including empty batches."""
    return cast_raw_table(batches, "gift_batches").withColumnRenamed(
        "created_at", "batch_created_at"
    )


def stage_products(products: DataFrame) -> DataFrame:
    """Stage the product catalogue. After a swap, the actual charge differs from the list price."""
    return cast_raw_table(products, "products").withColumnRenamed(
        "price_cents", "list_price_cents"
    )


def stage_gifts(gifts: DataFrame, settings: Settings) -> DataFrame:
    """Stage gifts and add lifecycle flags. Duplicate rows are kept."""
    return flag_lifecycle(cast_raw_table(gifts, "gifts"), settings)


def stage_for_lifecycle_filters(gifts: DataFrame, settings: Settings) -> DataFrame:
    """Stage gifts so that filters do not re-parse timestamps. This blocks predicate pushdown."""
    timestamp_columns = {
        name: prevent_inlining(col(name))
        for name, kind in RAW_COLUMNS["gifts"].items()
        if kind is ColumnKind.TIME
        and isinstance(gifts.schema[name].dataType, StringType)
    }
    return flag_lifecycle(
        cast_raw_table(gifts, "gifts").withColumns(timestamp_columns), settings
    )


def stage_updates(updates: DataFrame, settings: Settings) -> DataFrame:
    """Stage gift updates the same way as gifts, keeping ``update_id`` and ``exported_at``."""
    return flag_lifecycle(cast_raw_table(updates, "gift_updates"), settings)


def flag_lifecycle(gifts: DataFrame, settings: Settings) -> DataFrame:
    """Add lifecycle flags from parsed timestamps. Unparseable ones count as stages not reached."""
    return gifts.withColumns(
        {
            **lifecycle.stage_flags(),
            "days_to_accept": lifecycle.days_to_accept(),
            "has_lifecycle_anomaly": lifecycle.has_anomaly(),
            "is_lifecycle_censored": lifecycle.is_censored(settings),
        }
    )
