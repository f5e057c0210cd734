"""The daily GMV and acceptance marts.

Each is built in two steps: aggregate the additive totals, then derive the ratios. Incremental and
streaming jobs keep the totals up to date and reuse the second step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, to_date

from giftwright.functions.arithmetic import (
    cents_to_dollars,
    rounded_quotient,
    rounded_rate,
    sum_or_zero,
)
from giftwright.functions.lifecycle import is_booked, is_matured
from giftwright.operators.context import DimensionContext
from giftwright.settings import Settings

# All staged gift columns read by segmentation and the marts.
GIFT_INPUTS = (
    "gift_id",
    "batch_id",
    "product_id",
    "sent_at",
    "accepted_at",
    "final_amount_cents",
    "was_accepted",
    "was_swapped",
    "has_lifecycle_anomaly",
)
# Dimension columns read by segmentation and the marts.
CONTEXT_INPUTS = (
    "sender_user_id",
    "company_id",
    "plan_type",
    "industry",
    "gift_type",
    "is_international",
    "is_swag",
)
GMV_KEY = (
    "accepted_date",
    "sender_segment",
    "plan_type",
    "industry",
    "is_international",
    "is_swag",
    "gift_type",
)
ACCEPTANCE_KEY = (
    "sent_date",
    "sender_segment",
    "gift_type",
    "is_international",
    "plan_type",
    "industry",
)


def filter_booked_gifts(gifts: DataFrame) -> DataFrame:
    """Keep the gifts that count as revenue and add ``accepted_date``, the date they are charged."""
    return gifts.filter(is_booked()).withColumn("accepted_date", to_date("accepted_at"))


def filter_matured_gifts(gifts: DataFrame, settings: Settings) -> DataFrame:
    """Keep the gifts that count toward acceptance rates and add their cohort's ``sent_date``."""
    return gifts.filter(is_matured(settings)).withColumn(
        "sent_date", to_date("sent_at")
    )


def acceptance_counts() -> dict[str, Column]:
    """Return aggregate expressions that count sent and accepted gifts."""
    return {"gifts_sent": count("*"), "gifts_accepted": count_if("was_accepted")}


def gmv_totals(
    gifts: DataFrame, context: DimensionContext, group_cols: Sequence[str] = GMV_KEY
) -> DataFrame:
    """Aggregate the GMV mart's additive measures. ``gifts_priced`` counts non-null amounts."""
    return context.totals(
        context.attach(filter_booked_gifts(gifts), "is_swag"),
        group_cols,
        gifts_accepted=count("*"),
        gifts_swapped=count_if("was_swapped"),
        gmv_cents=sum_or_zero("final_amount_cents"),
        gifts_priced=count("final_amount_cents"),
    )


def finalize_gmv(totals: DataFrame) -> DataFrame:
    """Derive GMV mart rows from totals. Monetary columns are null, not 0, if no amount is valid."""
    gmv_cents_or_null = expr("CASE WHEN gifts_priced > 0 THEN gmv_cents END")
    return totals.withColumns(
        {
            "gmv_cents": gmv_cents_or_null,
            "gmv_usd": cents_to_dollars(gmv_cents_or_null),
            "avg_amount_usd": cents_to_dollars(
                rounded_quotient("gmv_cents", "gifts_priced")
            ),
        }
    ).drop("gifts_priced")


def build_daily_gmv(gifts: DataFrame, context: DimensionContext) -> DataFrame:
    """Compute gross merchandise value per :data:`GMV_KEY`."""
    return finalize_gmv(gmv_totals(gifts, context))


def aggregate_acceptance(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    group_cols: Sequence[str] = ACCEPTANCE_KEY,
) -> DataFrame:
    """Aggregate the acceptance mart's additive measures."""
    return context.totals(
        filter_matured_gifts(gifts, settings), group_cols, **acceptance_counts()
    )


def with_acceptance_rate(totals: DataFrame) -> DataFrame:
    """Add ``acceptance_rate``, rounded to four decimal places."""
    return totals.withColumn(
        "acceptance_rate", rounded_rate("gifts_accepted", "gifts_sent")
    )


def build_daily_acceptance(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Compute the acceptance rate of matured gifts per :data:`ACCEPTANCE_KEY`."""
    return with_acceptance_rate(aggregate_acceptance(gifts, context, settings))
