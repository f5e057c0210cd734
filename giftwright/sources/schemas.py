"""Declared schemas and schema validation for the raw exports."""

from __future__ import annotations

from collections.abc import Iterable
from enum import StrEnum

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SourceError(ValueError):
    """An export is missing or does not match its declared schema."""


class ColumnKind(StrEnum):
    """Logical type of a raw column. All but IDs and export timestamps arrive as strings."""

    ID = "id"
    TEXT = "text"
    LABEL = "label"
    TIME = "time"
    INTEGER = "integer"
    FLAG = "flag"
    EXPORT_TIME = "export_time"


_GIFT_COLUMNS = {
    "gift_id": ColumnKind.ID,
    "batch_id": ColumnKind.ID,
    "product_id": ColumnKind.ID,
    "recipient_email": ColumnKind.TEXT,
    "sent_at": ColumnKind.TIME,
    "opened_at": ColumnKind.TIME,
    "accepted_at": ColumnKind.TIME,
    "shipped_at": ColumnKind.TIME,
    "delivered_at": ColumnKind.TIME,
    "final_amount_cents": ColumnKind.INTEGER,
    "was_swapped": ColumnKind.FLAG,
}

# Each export's columns in order. The first column is the primary key.
RAW_COLUMNS: dict[str, dict[str, ColumnKind]] = {
    "companies": {
        "company_id": ColumnKind.ID,
        "name": ColumnKind.TEXT,
        "employee_count": ColumnKind.INTEGER,
        "industry": ColumnKind.LABEL,
        "created_at": ColumnKind.TIME,
        "plan_type": ColumnKind.LABEL,
    },
    "users": {
        "user_id": ColumnKind.ID,
        "created_at": ColumnKind.TIME,
        "company_id": ColumnKind.ID,
    },
    "gift_batches": {
        "batch_id": ColumnKind.ID,
        "sender_user_id": ColumnKind.ID,
        "created_at": ColumnKind.TIME,
        "scheduled_send_at": ColumnKind.TIME,
        "gift_type": ColumnKind.LABEL,
        "is_international": ColumnKind.FLAG,
    },
    "gifts": _GIFT_COLUMNS,
    "products": {
        "product_id": ColumnKind.ID,
        "brand_name": ColumnKind.TEXT,
        "category": ColumnKind.LABEL,
        "price_cents": ColumnKind.INTEGER,
        "is_swag": ColumnKind.FLAG,
    },
    "gift_updates": {
        "update_id": ColumnKind.ID,
        "exported_at": ColumnKind.EXPORT_TIME,
        **_GIFT_COLUMNS,
    },
    "gift_csv_lines": {
        "line_id": ColumnKind.ID,
        "file_name": ColumnKind.TEXT,
        "line_no": ColumnKind.ID,
        "line_text": ColumnKind.TEXT,
    },
}

# The five source tables that a refresh reads.
SOURCE_TABLES = ("companies", "users", "gift_batches", "gifts", "products")

# Child table, foreign key and parent table.
FOREIGN_KEYS = (
    ("gifts", "batch_id", "gift_batches"),
    ("gifts", "product_id", "products"),
    ("gift_batches", "sender_user_id", "users"),
    ("users", "company_id", "companies"),
)

# Accepted values for each categorical column. Product categories have no fixed list.
KNOWN_LABELS = {
    "plan_type": ("starter", "pro", "team"),
    "industry": (
        "technology",
        "financial_services",
        "healthcare",
        "retail",
        "professional_services",
        "manufacturing",
        "education",
        "media",
    ),
    "gift_type": ("specific_gift", "gift_of_choice", "collection"),
}

_SOURCE_TYPES = {ColumnKind.ID: LongType(), ColumnKind.EXPORT_TIME: TimestampNTZType()}
_TIME_TYPES = (TimestampType, TimestampNTZType, DateType)
# Types accepted in addition to string, for columns that an upstream tool has already cast.
_ACCEPTED_TYPES = {
    ColumnKind.ID: (IntegralType,),
    ColumnKind.TIME: _TIME_TYPES,
    ColumnKind.EXPORT_TIME: _TIME_TYPES,
    ColumnKind.INTEGER: (NumericType,),
    ColumnKind.FLAG: (BooleanType,),
}


def get_key_column(table: str) -> str:
    """Return the name of an export's primary key column."""
    return next(iter(RAW_COLUMNS[table]))


def raw_schema(table: str) -> StructType:
    """Return an export's schema as delivered by the source system."""
    return StructType(
        [
            StructField(name, _SOURCE_TYPES.get(kind, StringType()))
            for name, kind in RAW_COLUMNS[table].items()
        ]
    )


def require_columns(table: str, columns: Iterable[str], location: str) -> None:
    """Raise if a declared column is missing, since Spark would silently fill it with nulls."""
    present = set(columns)
    missing = [name for name in RAW_COLUMNS[table] if name not in present]
    if missing:
        raise SourceError(
            f"{table} at {location} lacks the column(s) {', '.join(missing)}"
        )


def resolve_schema(table: str, file_schema: StructType, location: str) -> StructType:
    """Return the declared columns with their stored types, rejecting incompatible types."""
    require_columns(table, file_schema.names, location)
    for name, kind in RAW_COLUMNS[table].items():
        dtype = file_schema[name].dataType
        if not isinstance(
            dtype, (StringType, NullType, *_ACCEPTED_TYPES.get(kind, ()))
        ):
            raise SourceError(
                f"{table}.{name} at {location} is {dtype.simpleString()}, not text or a {kind}"
            )
    return StructType(
        [StructField(name, file_schema[name].dataType) for name in RAW_COLUMNS[table]]
    )
