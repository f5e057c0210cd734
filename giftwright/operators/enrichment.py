"""The wide gift table: gifts denormalized with their batch, sender, company and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from giftwright.functions.lifecycle import was_scheduled
from giftwright.operators.context import DimensionContext
from giftwright.operators.joins import lookup

BATCH_COLUMNS = (
    "sender_user_id",
    "batch_created_at",
    "scheduled_send_at",
    "gift_type",
    "is_international",
)
ACCOUNT_COLUMNS = (
    "user_created_at",
    "company_id",
    "company_name",
    "industry",
    "plan_type",
    "employee_count",
    "company_created_at",
)
PRODUCT_COLUMNS = ("brand_name", "category", "list_price_cents", "is_swag")


def build_sender_accounts(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join users, as senders, to their companies. ``company_id`` is null if none matches."""
    senders = users.withColumnsRenamed(
        {"user_id": "sender_user_id", "company_id": "_named"}
    )
    company_lookup = companies.withColumn("_named", col("company_id"))
    return lookup(senders, company_lookup, "_named").drop("_named")


def enrich_gifts(gifts: DataFrame, context: DimensionContext) -> DataFrame:
    """Return one enriched row per staged gift row, even if it has no match in a dimension."""
    gift_cols = [name for name in gifts.columns if name != "was_sent"]
    added_cols = [*BATCH_COLUMNS, *ACCOUNT_COLUMNS, *PRODUCT_COLUMNS]
    enriched = context.attach(gifts, *added_cols).withColumn(
        "was_scheduled", was_scheduled()
    )
    added_cols.insert(added_cols.index("scheduled_send_at") + 1, "was_scheduled")
    return enriched.selectExpr(*gift_cols, *added_cols)
