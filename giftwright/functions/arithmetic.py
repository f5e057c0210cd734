"""Exact arithmetic for money and rates, using integer cents and integer rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum the rows matching ``where``, returning 0 if there are no non-null values."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce_zero(F.sum(value))


def ratio_if_positive(dividend: Column, divisor: Column) -> Column:
    """Return the ratio, or null unless ``divisor`` is positive, for metrics such as growth."""
    return when(divisor > 0, dividend / divisor)


def exact_product(left: str, right: str) -> Column:
    """Multiply two integer columns as decimals so ratios can be compared without overflow."""
    return expr(f"CAST(`{left}` AS DECIMAL(19, 0)) * CAST(`{right}` AS DECIMAL(19, 0))")


def rounded_rate(dividend: str, divisor: str) -> Column:
    """Return ``dividend / divisor`` rounded half up to four decimals; null if ``divisor`` is 0."""
    return expr(
        f"((20000 * `{dividend}` + `{divisor}`) div nullif(2 * `{divisor}`, 0)) / 10000D"
    )


def rounded_quotient(dividend: str, divisor: str) -> Column:
    """Round the quotient to an integer, half away from zero; null unless ``divisor`` > 0."""
    return expr(
        f"CASE WHEN `{divisor}` > 0 THEN "
        f"`{dividend}` div `{divisor}` + (2 * (`{dividend}` % `{divisor}`)) div `{divisor}` END"
    )


def cents_to_dollars(cents: Column | str) -> Column:
    """Convert cents to dollars."""
    return try_divide(cents, lit(100.0))


def dollars_to_cents(usd: str) -> Column:
    """Invert :func:`cents_to_dollars` so published dollar amounts can be summed exactly."""
    return expr(f"CAST(rint(`{usd}` * 100) AS BIGINT)")
