"""Maturity window sensitivity analysis and acceptance projections for immature cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    isnotnull,
    least,
    lit,
    when,
)

from giftwright.functions import lifecycle
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import explode_variants
from giftwright.plans.models import Models
from giftwright.settings import Settings

CANDIDATE_WINDOWS = (3, 7, 10, 14, 21, 28)


def maturity_window_sweep(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report acceptances missed by shorter maturity windows and gifts excluded by longer ones."""
    models = Models.open(spark, source, settings)
    return sweep_windows(models.gifts, models.context, models.settings)


def sweep_windows(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    windows: Sequence[int] = CANDIDATE_WINDOWS,
) -> DataFrame:
    """Compute acceptance rates per segment and maturity window in a single pass over the gifts.

    ``first_published_rate`` is the rate of the matured cohorts on the day they matured, and
    ``final_rate`` their current rate. ``missed_share`` is the share of acceptances after maturity.
    """

    def build_predicates(days: int) -> dict[str, Column]:
        is_matured = _age_days(settings) >= days
        return {
            "counted": is_matured,
            "accepted": is_matured & col("was_accepted"),
            "in_time": is_matured & (_known_lag_days(settings) <= days),
        }

    predicates = {days: build_predicates(days) for days in windows}
    segments = context.totals(
        gifts.filter(lifecycle.has_valid_lifecycle() & isnotnull("sent_at")),
        ["sender_segment"],
        gifts_sent=count("*"),
        **{
            f"{name}_{days}": count_if(predicate)
            for days in windows
            for name, predicate in predicates[days].items()
        },
    )
    by_window = explode_variants(
        {
            "days": lit(days),
            **{name: col(f"{name}_{days}") for name in predicates[days]},
        }
        for days in windows
    )
    return segments.select("sender_segment", "gifts_sent", by_window).selectExpr(
        "sender_segment",
        "bigint(days) AS window_days",
        "counted AS gifts_counted",
        "gifts_sent - counted AS gifts_held_back",
        "try_divide(in_time, counted) AS first_published_rate",
        "try_divide(accepted, counted) AS final_rate",
        "try_divide(accepted - in_time, accepted) AS missed_share",
    )


def acceptance_nowcast(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Project the final acceptance rate for send dates that are too recent for the mart."""
    models = Models.open(spark, source, settings)
    return project_recent_cohorts(models.gifts, models.context, models.settings)


def project_recent_cohorts(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Project the acceptance rate per segment and recent send date, up to the as-of date.

    ``late_rate`` is the eventual acceptance rate of the segment's matured gifts that were still
    unaccepted at this cohort's age. It is applied to the cohort's unaccepted gifts, and is null
    when there is no history.
    """
    is_recent = lifecycle.is_recent(settings)
    lag = _known_lag_days(settings)
    # Bucket recent gifts by age, and matured gifts by acceptance lag capped at the maturity window.
    day_bucket = when(is_recent, _age_days(settings)).otherwise(
        least(lag, lit(settings.maturity_days))
    )
    daily_counts = context.totals(
        gifts.filter(
            lifecycle.has_valid_lifecycle() & (_age_days(settings) >= 0)
        ).withColumn("day", day_bucket),
        ["sender_segment", "day"],
        gifts_sent=count_if(is_recent),
        accepted_so_far=count_if(is_recent & (lag <= col("day"))),
        matured=count_if(~is_recent),
        matured_accepted=count_if(~is_recent & col("was_accepted")),
    )
    longer_lag_window = (
        Window.partitionBy("sender_segment")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    late_rate = F.sum("matured_accepted").over(longer_lag_window) / F.sum(
        "matured"
    ).over(longer_lag_window)
    cohorts = daily_counts.withColumns(
        {"sent_date": date_sub(lit(settings.as_of), "day"), "late_rate": late_rate}
    )
    return cohorts.filter("gifts_sent > 0").selectExpr(
        "sent_date",
        "sender_segment",
        "gifts_sent",
        "accepted_so_far",
        "late_rate",
        "late_rate + (1 - late_rate) * accepted_so_far / gifts_sent AS projected_rate",
    )


def _age_days(settings: Settings) -> Column:
    return datediff(lit(settings.as_of), "sent_at")


def _known_lag_days(settings: Settings) -> Column:
    """Return calendar days from send to acceptance, or null if ``accepted_at`` is null or pending."""
    return when(
        ~lifecycle.is_pending("accepted", settings), datediff("accepted_at", "sent_at")
    )
