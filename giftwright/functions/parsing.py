"""Strict parsers for the exports' string columns. Malformed values become null and never raise.

Spark's casts alone are too permissive: they parse ``2025`` as a timestamp, ``10:00:00`` as that
time today and ``yes`` as true. The format is validated first, so the cast only validates the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

# Accepted formats: a date with optional time, fractional seconds and time zone; a signed integer.
TIMESTAMP_PATTERN = (
    r"\A *(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z| UTC|[+-]\d\d:\d\d)?)? *\z"
)
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def parse_timestamp(column: str) -> Column:
    """Parse a timestamp. The time defaults to midnight and the zone to the session's, UTC.

    Nearly all values are ``YYYY-MM-DD HH:MM:SS``, for which the regex costs three times as much as
    the cast. A fast path casts them with a ``00`` prefix and ``.0`` suffix. The cast allows six
    year digits and one fraction, so 19-byte values with a sign, padding, zone or short field fail.
    """
    fast_path = expr(
        f"CASE WHEN octet_length(`{column}`) = 19 AND `{column}` >= '0001' "
        f"THEN try_cast(concat('00', `{column}`, '.0') AS timestamp) END"
    )
    return coalesce(fast_path, _cast_if_matches(column, TIMESTAMP_PATTERN, "timestamp"))


def parse_integer(column: str) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(column, INTEGER_PATTERN, "bigint")


def parse_boolean(column: str) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return expr(
        f"CASE lower(trim(`{column}`)) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def prevent_inlining(value: Column) -> Column:
    """Stop Catalyst from inlining an expression into filters, without changing its value.

    Predicate pushdown substitutes the projected expression for every reference in the filter, so a
    lifecycle filter would parse each timestamp up to four times. This always-true condition makes
    the projection nondeterministic, which blocks the pushdown.
    """
    return when(expr("spark_partition_id() >= 0"), value)


def _cast_if_matches(column: str, pattern: str, sql_type: str) -> Column:
    return expr(
        f"CASE WHEN `{column}` RLIKE r'{pattern}' THEN try_cast(`{column}` AS {sql_type}) END"
    )
