"""Acceptance trend reports: rate shifts, mix effects, censoring and time to accept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    product,
    unix_date,
    when,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import exact_product, sum_or_zero
from giftwright.functions.times import period_start, days_between, seconds_between
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import sum_by_group, aggregate
from giftwright.operators.marts import (
    acceptance_counts,
    filter_booked_gifts,
    filter_matured_gifts,
)
from giftwright.operators.segmentation import MASS_OUTREACH
from giftwright.plans.models import Models
from giftwright.settings import Settings

MONTHLY_COHORT_KEY = ("sent_month", "sender_segment")


def acceptance_shift_alerts(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Flag daily rates more than 5 percentage points from the segment's trailing 28-day rate."""
    return flag_rate_shifts(Models.open(spark, source, settings).fct_acceptance_rate)


def flag_rate_shifts(
    mart: DataFrame, baseline_days: int = 28, threshold_points: int = 5
) -> DataFrame:
    """Flag rate shifts per send date and segment, comparing rates as exact fractions."""
    daily = sum_by_group(
        mart, ["sent_date", "sender_segment"], ["gifts_sent", "gifts_accepted"]
    )
    baseline_window = (
        Window.partitionBy("sender_segment")
        .orderBy(unix_date("sent_date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_with_baseline = daily.withColumns(
        {
            "base_sent": F.sum("gifts_sent").over(baseline_window),
            "base_accepted": F.sum("gifts_accepted").over(baseline_window),
        }
    )
    scaled_rate = exact_product("gifts_accepted", "base_sent")
    scaled_baseline = exact_product("base_accepted", "gifts_sent")
    exceeds_threshold = 100 * F.abs(
        scaled_rate - scaled_baseline
    ) > threshold_points * exact_product("gifts_sent", "base_sent")
    return daily_with_baseline.select(
        *daily.columns,
        expr("gifts_accepted / gifts_sent AS acceptance_rate"),
        expr("base_accepted / base_sent AS baseline_rate"),
        exceeds_threshold.eqNullSafe(True).alias("is_alert"),
    )


def censored_acceptance_impact(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Check whether including gifts censored at the snapshot time changes acceptance rates."""
    models = Models.open(spark, source, settings)
    return compare_censored_rates(models.gifts, models.context, models.settings)


def compare_censored_rates(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Compute acceptance rates with and without censored gifts per send month and segment."""
    is_uncensored = ~col("is_lifecycle_censored")
    cohorts = context.totals(
        _with_sent_month(filter_matured_gifts(gifts, settings)),
        MONTHLY_COHORT_KEY,
        **acceptance_counts(),
        kept_sent=count_if(is_uncensored),
        kept_accepted=count_if(is_uncensored & col("was_accepted")),
    )
    rates_differ = exact_product("gifts_accepted", "kept_sent") != exact_product(
        "kept_accepted", "gifts_sent"
    )
    return cohorts.withColumn(
        "rates_differ", rates_differ | (col("kept_sent") == 0)
    ).selectExpr(
        *MONTHLY_COHORT_KEY,
        "gifts_sent",
        "gifts_sent - kept_sent AS gifts_censored",
        "gifts_accepted / gifts_sent AS rate_with_censored",
        "try_divide(kept_accepted, kept_sent) AS rate_without_censored",
        "rates_differ",
    )


def acceptance_mix_shift(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Separate underlying acceptance rate changes from shifts in the mass outreach volume share."""
    models = Models.open(spark, source, settings)
    return compute_mix_adjusted_rates(models.gifts, models.context, models.settings)


def compute_mix_adjusted_rates(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Compute each send month's actual rate and its rate reweighted to the long-run segment mix."""
    matured = _with_sent_month(filter_matured_gifts(gifts, settings))
    cohorts = context.totals(matured, MONTHLY_COHORT_KEY, **acceptance_counts())
    long_run_volume = F.sum("gifts_sent").over(Window.partitionBy("sender_segment"))
    mass_outreach_sent = sum_or_zero(
        "gifts_sent", col("sender_segment") == MASS_OUTREACH
    )
    return aggregate(
        cohorts.withColumn("weight", long_run_volume),
        ["sent_month"],
        gifts_sent=F.sum("gifts_sent"),
        mass_share=mass_outreach_sent / F.sum("gifts_sent"),
        acceptance_rate=expr("sum(gifts_accepted) / sum(gifts_sent)"),
        constant_mix_rate=expr(
            "sum(weight * (gifts_accepted / gifts_sent)) / sum(weight)"
        ),
    )


def acceptance_survival_curve(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate cumulative acceptance by gift age and segment, right-censoring pending gifts."""
    models = Models.open(spark, source, settings)
    return estimate_survival(models.gifts, models.context, models.settings)


def estimate_survival(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Compute the Kaplan-Meier estimate for each segment and gift age with an acceptance."""
    snapshot_at = lit(settings.snapshot_at)
    observed = gifts.filter(
        lifecycle.has_valid_lifecycle()
        & (col("sent_at") <= snapshot_at)
        & expr("accepted_at IS NULL OR accepted_at >= sent_at")
    )
    is_event = col("accepted_at") < snapshot_at
    age_days = when(is_event, col("days_to_accept")).otherwise(
        days_between("sent_at", snapshot_at)
    )
    counts_by_age = context.totals(
        observed.withColumn("age_days", age_days),
        ["sender_segment", "age_days"],
        leaving=count("*"),
        acceptances=count_if(is_event),
    )
    segment_window = Window.partitionBy("sender_segment")
    survival_probability = product(expr("1 - acceptances / at_risk")).over(
        segment_window.orderBy("age_days")
    )
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("leaving").over(segment_window.orderBy(desc("age_days")))
        )
        .filter("acceptances > 0")
        .select("sender_segment", "age_days", "at_risk", "acceptances")
        .withColumn("cumulative_acceptance", 1 - survival_probability)
    )


def approx_accept_time_quantiles(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate time-to-accept percentiles to monitor whether the maturity window is long enough."""
    models = Models.open(spark, source, settings)
    return sketch_accept_times(models.gifts, models.context, models.settings)


def sketch_accept_times(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate time-to-accept percentiles per send month and segment.

    The relative rank error is at most 1 / ``accuracy``.
    """
    accepted_gifts = filter_booked_gifts(gifts).filter(
        isnotnull("sent_at") & ~lifecycle.is_pending("accepted", settings)
    )
    durations = _with_sent_month(accepted_gifts).withColumn(
        "wait", seconds_between("sent_at", "accepted_at")
    )
    percentiles = aggregate(
        context.attach(durations, "sender_segment"),
        MONTHLY_COHORT_KEY,
        gifts_accepted=count("*"),
        waits=percentile_approx("wait", [0.5, 0.9, 0.99], accuracy),
    )
    return percentiles.selectExpr(
        *MONTHLY_COHORT_KEY,
        "gifts_accepted",
        "waits[0] AS p50_seconds",
        "waits[1] AS p90_seconds",
        "waits[2] AS p99_seconds",
    )


def _with_sent_month(gifts: DataFrame) -> DataFrame:
    return gifts.withColumn("sent_month", period_start("sent_at", "month"))
