"""Streaming jobs for gift updates, which can be late, duplicated and out of order.

They take the same arguments as the jobs in :mod:`giftwright.streaming.gifts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    expr,
    isnull,
    max_by,
    sequence,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import sum_or_zero
from giftwright.operators.grouping import aggregate
from giftwright.operators.joins import lookup
from giftwright.operators.staging import stage_updates
from giftwright.plans import upkeep
from giftwright.plans.models import Models
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Transaction, Warehouse
from giftwright.streaming.runtime import deduplicate_stream, write_micro_batches

GIFT_STATES = "gift_states"
QUALITY_WINDOWS = "update_quality"
# The additive counts that QUALITY_WINDOWS is derived from.
ISSUE_COUNTS = "update_issue_counts"
QUALITY_WINDOW_DAYS = 7


def start_gift_upsert(
    arrivals: DataFrame,
    models: Models,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each gift's latest state. A stale update only increments ``version_count``."""
    state = struct(
        "update_id",
        "exported_at",
        "accepted_at",
        "final_amount_cents",
        "has_lifecycle_anomaly",
        lifecycle.furthest_stage().alias("furthest_stage"),
    )
    versions = stage_updates(arrivals, models.settings).select(
        "gift_id", "update_id", state.alias("state")
    )
    gift_states = aggregate(
        deduplicate_stream(versions, "update_id"),
        ["gift_id"],
        version_count=count("*"),
        newest=max_by("state", "update_id"),
    ).select("gift_id", "version_count", "newest.*")

    def write_batch(transaction: Transaction, changed_states: DataFrame) -> None:
        transaction.upsert(GIFT_STATES, materialize(changed_states), "gift_id")

    return write_micro_batches(
        gift_states, warehouse, GIFT_STATES, write_batch, "update", interval
    )


def start_quality_monitor(
    arrivals: DataFrame,
    models: Models,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Count known data quality issues in the update feed over a seven-day sliding window."""
    flagged_updates = stage_updates(arrivals, models.settings).select(
        "update_id",
        "batch_id",
        to_date("exported_at").alias("export_date"),
        "has_lifecycle_anomaly",
        lifecycle.amount_violation().isNotNull().alias("has_amount_mismatch"),
    )

    def write_batch(transaction: Transaction, updates: DataFrame) -> None:
        micro_batch = models.over_part(updates)
        key = ["window_start"]
        counts = count_issues_by_window(micro_batch.gifts, micro_batch.stg_gift_batches)
        totals = upkeep.add_stored_totals(transaction, ISSUE_COUNTS, counts, key)
        transaction.upsert(ISSUE_COUNTS, totals, key)
        issue_shares = totals.withColumn(
            "issue_share", expr("with_issue / update_count")
        )
        transaction.upsert(QUALITY_WINDOWS, issue_shares.drop("with_issue"), key)

    new_updates = deduplicate_stream(flagged_updates, "update_id")
    return write_micro_batches(
        new_updates, warehouse, QUALITY_WINDOWS, write_batch, interval=interval
    )


def count_issues_by_window(updates: DataFrame, batches: DataFrame) -> DataFrame:
    """Count updates and their issues in every sliding window that contains their export date."""
    update_counts = aggregate(
        updates,
        ["batch_id", "export_date", "has_lifecycle_anomaly", "has_amount_mismatch"],
        updates=count("*"),
    )
    joined = lookup(
        update_counts, batches.selectExpr("batch_id", "true AS is_known"), "batch_id"
    )
    window_starts = sequence(
        date_sub("export_date", QUALITY_WINDOW_DAYS - 1), "export_date"
    )
    has_anomaly = col("has_lifecycle_anomaly")
    has_mismatch = col("has_amount_mismatch")
    has_unknown_batch = isnull("is_known")
    return aggregate(
        joined.withColumn("window_start", explode(window_starts)),
        ["window_start"],
        update_count=F.sum("updates"),
        anomalies=sum_or_zero("updates", has_anomaly),
        amount_mismatches=sum_or_zero("updates", has_mismatch),
        unknown_batches=sum_or_zero("updates", has_unknown_batch),
        with_issue=sum_or_zero(
            "updates", has_anomaly | has_mismatch | has_unknown_batch
        ),
    )
