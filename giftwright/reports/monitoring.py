"""Mart monitoring: daily dashboard metrics, reconciliation and restatement checks."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, to_date, try_divide

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import sum_or_zero, dollars_to_cents
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import (
    sum_by_group,
    aggregate,
    fill_gaps,
    explode_variants,
    union_all,
)
from giftwright.operators.marts import GIFT_INPUTS, GMV_KEY
from giftwright.operators.versions import get_current_versions
from giftwright.plans.incremental import LOAD_DATES
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize, materialize_result
from giftwright.sources.warehouse import Warehouse

ROLLING_DAYS = (7, 28)
SHARED_DIMENSIONS = ("sender_segment", "plan_type", "industry")


def fct_metrics_daily(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Write a summary table of daily and rolling GMV, acceptance rate and active senders."""
    models = Models.open(spark, source, settings)
    metrics = compute_daily_metrics(models.gifts, models.context, models.settings)
    return Warehouse(spark, destination).replace("fct_metrics_daily", metrics)


def compute_daily_metrics(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Compute metrics per segment and day, from the first activity through the as-of date."""
    events = gifts.select(
        "*",
        explode_variants(
            {"is_send": lit(stage == "sent"), "metric_date": to_date(f"{stage}_at")}
            for stage in ("sent", "accepted")
        ),
    ).filter("is_send OR was_accepted")
    is_send = col("is_send")
    in_cohort = is_send & lifecycle.is_matured(settings)
    sender_totals = context.totals(
        events,
        ["sender_user_id", "sender_segment", "metric_date"],
        sends=count_if(is_send),
        gmv_cents=sum_or_zero(
            "final_amount_cents", ~is_send & lifecycle.has_valid_lifecycle()
        ),
        matured=count_if(in_cohort),
        accepted=count_if(in_cohort & col("was_accepted")),
    )
    measures = ["gmv_cents", "active_senders", "matured", "accepted"]
    is_active = expr("int(sends > 0 AND sender_user_id IS NOT NULL)")
    sparse_daily = sum_by_group(
        sender_totals.withColumn("active_senders", is_active),
        ["sender_segment", "metric_date"],
        measures,
    )
    date_range = (F.min("metric_date").over(Window.partitionBy()), lit(settings.as_of))
    daily = fill_gaps(
        sparse_daily, ["sender_segment"], "metric_date", date_range, measures
    )

    def rolling_sum(column: str, days: int) -> Column:
        segment_window = Window.partitionBy("sender_segment").orderBy("metric_date")
        return F.sum(column).over(
            segment_window.rowsBetween(1 - days, Window.currentRow)
        )

    def rolling_rate(days: int) -> Column:
        return try_divide(rolling_sum("accepted", days), rolling_sum("matured", days))

    return daily.select(
        "metric_date",
        "sender_segment",
        "gmv_cents",
        "active_senders",
        try_divide("accepted", "matured").alias("acceptance_rate"),
        *(
            (rolling_sum("gmv_cents", n) / n).alias(f"gmv_avg_{n}d")
            for n in ROLLING_DAYS
        ),
        *(
            (rolling_sum("active_senders", n) / n).alias(f"senders_avg_{n}d")
            for n in ROLLING_DAYS
        ),
        *(rolling_rate(n).alias(f"acceptance_rate_{n}d") for n in ROLLING_DAYS),
    )


def mart_reconciliation(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Check that the three marts reconcile after accounting for their different exclusions."""
    models = Models.open(spark, source, settings)
    return materialize_result(lambda: reconcile_marts(models.for_several_passes()))


def reconcile_marts(models: Models) -> DataFrame:
    """Reconcile mart totals for each combination of the shared dimensions.

    Sender LTV excludes nothing, GMV excludes anomalies, and cohorts also exclude unmatured gifts.
    """
    is_anomalous = col("has_lifecycle_anomaly")
    is_unmatured = ~is_anomalous & ~lifecycle.is_matured(models.settings).eqNullSafe(
        True
    )
    combined = union_all(
        [
            models.fct_sender_ltv.select(
                *SHARED_DIMENSIONS,
                dollars_to_cents("gmv_lifetime_usd").alias("ltv_cents"),
                col("gifts_sent").alias("ltv_gifts"),
            ),
            models.fct_gmv_daily.selectExpr(*SHARED_DIMENSIONS, "gmv_cents"),
            models.fct_acceptance_rate.selectExpr(
                *SHARED_DIMENSIONS, "gifts_sent AS cohort_gifts"
            ),
            models.context.totals(
                models.gifts.filter(is_anomalous | is_unmatured),
                SHARED_DIMENSIONS,
                anomalous_cents=sum_or_zero("final_amount_cents", is_anomalous),
                anomalous_gifts=count_if(is_anomalous),
                unmatured_gifts=count_if(is_unmatured),
            ),
        ]
    )
    amount_cols = ("ltv_cents", "gmv_cents", "anomalous_cents")
    count_cols = ("ltv_gifts", "cohort_gifts", "anomalous_gifts", "unmatured_gifts")
    totals = aggregate(
        combined,
        SHARED_DIMENSIONS,
        **{name: sum_or_zero(name) for name in amount_cols + count_cols},
    )
    return totals.withColumn(
        "is_balanced",
        expr("ltv_cents = gmv_cents + anomalous_cents")
        & expr("ltv_gifts = cohort_gifts + anomalous_gifts + unmatured_gifts"),
    )


def gmv_restatement(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    restated_as_of: date = LOAD_DATES[-1],
) -> DataFrame:
    """Show which published daily GMV figures the update feed changes, and by how much."""
    published = Models.open(spark, source, settings)
    current_gifts = get_current_versions(
        published.stg_gifts.select(*GIFT_INPUTS), published.updates
    )
    restated_settings = replace(published.settings, as_of=restated_as_of)

    def compare() -> DataFrame:
        restated = published.over(
            materialize(current_gifts), settings=restated_settings
        )
        return compare_gmv_marts(published.fct_gmv_daily, restated.fct_gmv_daily)

    return materialize_result(compare)


def compare_gmv_marts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed between two versions of the GMV mart."""
    combined = union_all(
        mart.selectExpr(
            *GMV_KEY,
            f"gifts_accepted AS {prefix}_gifts",
            f"gmv_cents AS {prefix}_gmv_cents",
        )
        for prefix, mart in (("old", old), ("new", new))
    )
    measures = ("old_gifts", "new_gifts", "old_gmv_cents", "new_gmv_cents")
    return (
        sum_by_group(combined, GMV_KEY, measures)
        .filter("NOT (old_gifts <=> new_gifts AND old_gmv_cents <=> new_gmv_cents)")
        .selectExpr(
            *GMV_KEY,
            """CASE WHEN old_gifts IS NULL THEN 'added' WHEN new_gifts IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_kind""",
            *measures,
            "coalesce(new_gmv_cents, 0) - coalesce(old_gmv_cents, 0) AS delta_cents",
        )
    )
