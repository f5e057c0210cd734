"""Streaming jobs for gift exports.

Each job takes the ``arrivals`` from :func:`giftwright.streaming.runtime.read_landing_stream`, the
``models`` that supply the static tables and settings, and a dedicated warehouse. It returns the
running query. When restarted on the same warehouse, it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when
from pyspark.sql.streaming import StreamingQuery

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import rounded_rate
from giftwright.operators import marts, segmentation
from giftwright.operators.grouping import aggregate
from giftwright.operators.staging import (
    flag_lifecycle,
    stage_for_lifecycle_filters,
    cast_raw_table,
)
from giftwright.plans import upkeep
from giftwright.plans.models import Models
from giftwright.sources.warehouse import Transaction, Warehouse
from giftwright.streaming.runtime import deduplicate_stream, write_micro_batches

ENRICHED_GIFTS = "int_gifts_enriched"
GMV_MART = "fct_gmv_daily"
COHORTS = "acceptance_cohorts"
SEGMENT_CHANGES = "segment_changes"


def start_gift_staging(
    arrivals: DataFrame,
    models: Models,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage and enrich incoming gifts, dropping duplicates no matter how late they arrive."""

    def write_batch(transaction: Transaction, gifts: DataFrame) -> None:
        micro_batch = models.over_part(flag_lifecycle(gifts, models.settings))
        transaction.append(ENRICHED_GIFTS, micro_batch.int_gifts_enriched)

    new_gifts = deduplicate_stream(cast_raw_table(arrivals, "gifts"), "gift_id")
    return write_micro_batches(
        new_gifts, warehouse, ENRICHED_GIFTS, write_batch, interval=interval
    )


def start_gmv_daily(
    arrivals: DataFrame,
    models: Models,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the GMV mart incrementally, adding late gifts to their acceptance date with no cutoff.

    Segment labels are saved on the first run and then frozen, so that all micro-batches are
    attributed consistently. The mart's totals are the only state.
    """
    if upkeep.SEGMENTS_TABLE not in warehouse:
        warehouse.replace(upkeep.SEGMENTS_TABLE, models.int_sender_segment)
    segments = warehouse.read(upkeep.SEGMENTS_TABLE)

    def write_batch(transaction: Transaction, gifts: DataFrame) -> None:
        micro_batch = models.over_part(gifts, segments)
        upkeep.add_gmv(
            transaction, marts.gmv_totals(micro_batch.gifts, micro_batch.context)
        )

    booked_gifts = _select_mart_columns(arrivals, models).filter(lifecycle.is_booked())
    return write_micro_batches(
        booked_gifts, warehouse, GMV_MART, write_batch, interval=interval
    )


def start_acceptance_cohorts(
    arrivals: DataFrame,
    models: Models,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate gifts into send-date cohorts and publish the acceptance rate of matured cohorts."""
    sent_gifts = (
        stage_for_lifecycle_filters(arrivals, models.settings)
        .filter(lifecycle.has_valid_lifecycle() & col("was_sent"))
        .selectExpr(
            "gift_id", "to_date(sent_at) AS sent_date", "was_opened", "was_accepted"
        )
    )
    cohorts = aggregate(
        deduplicate_stream(sent_gifts, "gift_id"),
        ["sent_date"],
        gifts_sent=count("*"),
        gifts_opened=count_if("was_opened"),
        gifts_accepted=count_if("was_accepted"),
    )

    def write_batch(transaction: Transaction, all_cohorts: DataFrame) -> None:
        transaction.replace(
            COHORTS, flag_matured_cohorts(all_cohorts, models.settings.maturity_days)
        )

    return write_micro_batches(
        cohorts, warehouse, COHORTS, write_batch, "complete", interval
    )


def flag_matured_cohorts(cohorts: DataFrame, maturity_days: int) -> DataFrame:
    """Add each cohort's status as of the latest send date, and its acceptance rate if matured."""
    latest_sent_date = F.max("sent_date").over(Window.partitionBy())
    is_matured = datediff(latest_sent_date, "sent_date") >= maturity_days
    return cohorts.withColumns(
        {
            "status": when(is_matured, "matured").otherwise("in_flight"),
            "acceptance_rate": when(
                is_matured, rounded_rate("gifts_accepted", "gifts_sent")
            ),
        }
    )


def start_sender_segment(
    arrivals: DataFrame,
    models: Models,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Reclassify companies as their gifts arrive, and log each change in ``segment_changes``.

    Counts are stored per gift batch, so a gift batch can span micro-batches and the median stays
    exact. The counts are valid for one as-of date, so restarts must use the original settings.
    """
    settings = models.settings

    def write_batch(transaction: Transaction, gifts: DataFrame) -> None:
        micro_batch = models.over_part(gifts)
        activity = segmentation.batch_activity(
            micro_batch.gifts, micro_batch.context, settings
        )
        company_activity = activity.filter("company_id IS NOT NULL")
        changes = upkeep.add_batch_activity(
            transaction, company_activity, settings.rule
        )
        micro_batch_id = lit(transaction.tag(upkeep.SEGMENTS_TABLE)["portion"]).cast(
            "long"
        )
        transaction.append(
            SEGMENT_CHANGES, changes.withColumn("portion", micro_batch_id)
        )

    staged_gifts = _select_mart_columns(arrivals, models)
    return write_micro_batches(
        staged_gifts,
        warehouse,
        upkeep.SEGMENTS_TABLE,
        write_batch,
        interval=interval,
        fixed=settings,
    )


def _select_mart_columns(arrivals: DataFrame, models: Models) -> DataFrame:
    """Stage gifts and select the mart inputs, as Spark cannot prune across ``foreachBatch``."""
    return stage_for_lifecycle_filters(arrivals, models.settings).select(
        *marts.GIFT_INPUTS
    )
