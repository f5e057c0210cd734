"""Helpers that merge deltas into stored aggregates, shared by incremental and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from giftwright.operators import marts, segmentation
from giftwright.operators.grouping import sum_by_group, union_all
from giftwright.operators.joins import rows_with
from giftwright.settings import SegmentRule
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Transaction

SEGMENTS_TABLE = "int_sender_segment"
# State tables for additive measures that cannot be derived from the published tables.
BATCH_ACTIVITY_TABLE = "batch_activity"
GMV_TOTALS_TABLE = "gmv_totals"


def add_gmv(transaction: Transaction, change: DataFrame) -> None:
    """Merge GMV deltas into the stored mart, deleting groups with no remaining gifts."""
    is_empty = col("gifts_accepted") == 0
    totals = add_stored_totals(transaction, GMV_TOTALS_TABLE, change, marts.GMV_KEY)
    transaction.upsert(GMV_TOTALS_TABLE, totals, marts.GMV_KEY, is_empty)
    transaction.upsert(
        "fct_gmv_daily", marts.finalize_gmv(totals), marts.GMV_KEY, is_empty
    )


def add_acceptance(transaction: Transaction, change: DataFrame) -> None:
    """Merge cohort count deltas into the stored mart, deleting groups with no remaining gifts."""
    totals = add_stored_totals(
        transaction, "fct_acceptance_rate", change, marts.ACCEPTANCE_KEY
    )
    updates = marts.with_acceptance_rate(totals)
    transaction.upsert(
        "fct_acceptance_rate", updates, marts.ACCEPTANCE_KEY, col("gifts_sent") == 0
    )


def add_batch_activity(
    transaction: Transaction, change: DataFrame, rule: SegmentRule
) -> DataFrame:
    """Append batch count deltas and reclassify the affected companies.

    Deltas are bucketed by batch, so only the per-company histograms are shuffled.

    Returns the companies whose segment changed, with ``previous_segment`` (null for a new company)
    and ``sender_segment`` (null for a company with no remaining gifts).
    """
    appended_deltas = transaction.append(
        BATCH_ACTIVITY_TABLE, change, bucket_by="batch_id"
    )
    segments = label_companies(transaction.read(BATCH_ACTIVITY_TABLE), rule)
    affected_companies = appended_deltas.select("company_id").distinct()
    updates = materialize(rows_with(segments, affected_companies, ["company_id"]))

    existing = (
        transaction.read(SEGMENTS_TABLE)
        if SEGMENTS_TABLE in transaction
        else updates.limit(0)
    )
    has_no_gifts = col("total_gifts_sent") == 0
    transaction.upsert(SEGMENTS_TABLE, updates, "company_id", has_no_gifts)
    previous_segments = existing.selectExpr(
        "company_id", "sender_segment AS previous_segment"
    )
    return (
        updates.filter("company_id IS NOT NULL")
        .select(
            "company_id",
            when(~has_no_gifts, col("sender_segment")).alias("sender_segment"),
        )
        .join(previous_segments, "company_id", "left")
        .filter("previous_segment IS DISTINCT FROM sender_segment")
    )


def label_companies(deltas: DataFrame, rule: SegmentRule) -> DataFrame:
    """Build the segment table from batch deltas. Companies whose deltas cancel out have 0 gifts."""
    measures = [name for name in deltas.columns if name not in segmentation.BATCH_KEY]
    statistics = segmentation.compute_company_statistics(
        sum_by_group(deltas, segmentation.BATCH_KEY, measures)
    )
    return segmentation.build_segment_table(segmentation.classify(statistics, rule))


def add_stored_totals(
    transaction: Transaction, table: str, change: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the stored totals plus deltas for the keys in ``change``.

    Scans the whole table, so it is intended for tables whose size is bounded by the date range.
    """
    stored_dfs = [transaction.read(table)] if table in transaction else []
    measures = [name for name in change.columns if name not in key_cols]
    combined = union_all([change.withColumn("_touched", lit(1)), *stored_dfs])
    totals = sum_by_group(combined, key_cols, [*measures, "_touched"])
    return materialize(totals.filter("_touched > 0").drop("_touched"))
