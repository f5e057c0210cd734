"""Sender lifetime value (LTV) and value over a fixed-length initial window.

Lifetime value ranks accounts but favours long-tenured senders. The initial window makes cohorts
comparable. Both metrics include anomalous gifts, since they were charged like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, when

from giftwright.functions.arithmetic import cents_to_dollars, rounded_rate
from giftwright.functions.times import add_days, days_between
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import aggregate
from giftwright.operators.marts import acceptance_counts
from giftwright.settings import Settings

SENDER_COLUMNS = (
    "sender_user_id",
    "company_id",
    "plan_type",
    "industry",
    "sender_segment",
    "first_active_at",
)


def first_activity(batches: DataFrame) -> DataFrame:
    """Return each sender's batch count and first batch timestamp, including empty batches.

    The timestamp is a proxy for signup time, since many users were created after their first send.
    """
    return aggregate(
        batches,
        ["sender_user_id"],
        batch_count=count("*"),
        first_active_at=F.min("batch_created_at"),
    )


def gift_value() -> Column:
    """Return the charge in cents (possibly null) for an accepted gift, and 0 otherwise."""
    return expr("CASE WHEN was_accepted THEN final_amount_cents ELSE 0 END")


def sent_within(days: int) -> Column:
    """Check if a gift was sent within ``days`` of first activity, regardless of acceptance time."""
    return col("sent_at") < add_days("first_active_at", days)


def early_value(days: int) -> Column:
    """Sum the value in cents of gifts :func:`sent_within` the window; null if there are none."""
    return F.sum(when(sent_within(days), gift_value()))


def window_is_complete(
    settings: Settings, start_column: str = "first_active_at"
) -> Column:
    """Check if the initial window has elapsed, making its value comparable across senders."""
    return datediff(lit(settings.as_of), start_column) >= settings.value_window_days


def tenure_days() -> Column:
    """Return the number of whole days between a sender's first and last gift."""
    return days_between("first_sent_at", "last_sent_at")


def lifetime_measures() -> dict[str, Column]:
    """Return aggregations for a sender's gift counts, GMV and first and last send times."""
    return {
        **acceptance_counts(),
        "gmv_lifetime_cents": F.sum(gift_value()),
        "first_sent_at": F.min("sent_at"),
        "last_sent_at": F.max("sent_at"),
    }


def build_sender_ltv(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    **extra_measures: Column,
) -> DataFrame:
    """Build one LTV row per sender with gifts, computing any extra measures in the same pass."""
    sender_totals = context.totals(
        context.attach(gifts, "sender_user_id", "first_active_at"),
        SENDER_COLUMNS,
        **lifetime_measures(),
        early_cents=early_value(settings.value_window_days),
        **extra_measures,
    )
    return finalize_sender_ltv(sender_totals, settings, *extra_measures)


def finalize_sender_ltv(
    sender_totals: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Derive the mart columns from per-sender :func:`lifetime_measures` and ``early_cents``."""
    return sender_totals.select(
        *SENDER_COLUMNS,
        "first_sent_at",
        "last_sent_at",
        tenure_days().alias("sender_tenure_days"),
        "gifts_sent",
        "gifts_accepted",
        rounded_rate("gifts_accepted", "gifts_sent").alias("acceptance_rate"),
        cents_to_dollars("gmv_lifetime_cents").alias("gmv_lifetime_usd"),
        when(window_is_complete(settings), cents_to_dollars("early_cents")).alias(
            "gmv_first_180d_usd"
        ),
        *extra_columns,
    )
