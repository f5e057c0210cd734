"""Reports that compare senders by cohort, launch window and lifetime value (LTV)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    sqrt,
    to_date,
    try_divide,
    var_samp,
    when,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import (
    cents_to_dollars,
    sum_or_zero,
    dollars_to_cents,
)
from giftwright.functions.times import add_days, calendar_months_between, period_start
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import (
    sum_by_group,
    aggregate,
    fill_gaps,
    explode_variants,
)
from giftwright.operators.ordering import exact_median, rank_values, top_n_per_group
from giftwright.operators.sender_value import (
    build_sender_ltv,
    sent_within,
    window_is_complete,
)
from giftwright.plans.models import Models
from giftwright.settings import Settings

COHORT_KEY = ("cohort_month", "sender_segment")

# Inclusive ranges of first-activity dates.
DateRange = tuple[date, date]
LAUNCH_WINDOW = (date(2025, 1, 1), date(2025, 6, 30))
CONTROL_WINDOW = (date(2024, 7, 1), date(2024, 12, 31))


def ltv_cohort_summary(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Summarize LTV by segment and cohort month. LTV is skewed, so medians are the main metric."""
    return summarize_cohorts(Models.open(spark, source, settings).fct_sender_ltv)


def summarize_cohorts(ltv: DataFrame) -> DataFrame:
    """Return the exact median and mean sender value, one row per cohort."""
    unpivoted = ltv.filter("first_active_at IS NOT NULL").select(
        period_start("first_active_at", "month").alias("cohort_month"),
        "sender_segment",
        explode_variants(
            {"span": lit(span), "cents": dollars_to_cents(f"gmv_{span}_usd")}
            for span in ("lifetime", "first_180d")
        ),
    )
    histogram = aggregate(unpivoted, unpivoted.columns, senders=F.count("*"))
    non_null_count = sum_or_zero("senders", isnotnull("cents"))
    span_stats = aggregate(
        rank_values(histogram, [*COHORT_KEY, "span"], "cents", "senders"),
        [*COHORT_KEY, "span"],
        everyone=F.sum("senders"),
        with_value=non_null_count,
        median=cents_to_dollars(exact_median("cents")),
        mean=cents_to_dollars(try_divide(expr("sum(cents * senders)"), non_null_count)),
    )

    def pivot_metric(span: str, metric: str) -> Column:
        return F.max(when(col("span") == span, col(metric)))

    return aggregate(
        span_stats,
        COHORT_KEY,
        sender_count=pivot_metric("lifetime", "everyone"),
        median_lifetime_usd=pivot_metric("lifetime", "median"),
        mean_lifetime_usd=pivot_metric("lifetime", "mean"),
        senders_with_180d=pivot_metric("first_180d", "with_value"),
        median_first_180d_usd=pivot_metric("first_180d", "median"),
        mean_first_180d_usd=pivot_metric("first_180d", "mean"),
    )


def unconverted_senders(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """List senders with no accepted gifts, with indicators that they may still convert."""
    models = Models.open(spark, source, settings)
    return find_unconverted_senders(models.gifts, models.context, models.settings)


def find_unconverted_senders(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Return one row per sender with no accepted gifts."""
    conversion_signals = {
        "gifts_opened": count_if("was_opened"),
        "gifts_immature": count_if(lifecycle.is_recent(settings)),
    }
    senders = build_sender_ltv(gifts, context, settings, **conversion_signals)
    return senders.filter("sender_user_id IS NOT NULL AND gifts_accepted = 0").select(
        "sender_user_id",
        "company_id",
        "sender_segment",
        "first_active_at",
        "last_sent_at",
        "gifts_sent",
        *conversion_signals,
    )


def top_senders(
    spark: SparkSession, source: str, settings: Settings | None = None, count: int = 100
) -> DataFrame:
    """List the highest-LTV senders in each segment, for account prioritization."""
    models = Models.open(spark, source, settings)
    return rank_senders(models.fct_sender_ltv, models.context, count)


def rank_senders(ltv: DataFrame, context: DimensionContext, count: int) -> DataFrame:
    """Return the top ``count`` senders in each segment by lifetime value."""
    senders_with_ltv = ltv.filter(
        "sender_user_id IS NOT NULL AND gmv_lifetime_usd IS NOT NULL"
    )
    top_ranked = top_n_per_group(
        senders_with_ltv,
        ["sender_segment"],
        "gmv_lifetime_usd",
        "sender_user_id",
        count,
        "value_rank",
    )
    return context.attach(top_ranked, "company_name").select(
        "sender_user_id",
        "sender_segment",
        "value_rank",
        "company_id",
        "company_name",
        "gifts_sent",
        "last_sent_at",
        "gmv_lifetime_usd",
    )


def sender_cohort_curves(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report retention and cumulative value by age, so that monthly cohorts are comparable."""
    models = Models.open(spark, source, settings)
    return build_cohort_curves(models.gifts, models.context, models.settings)


def build_cohort_curves(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Return one row per cohort and age in months, up to the as-of date."""
    sender_months = context.totals(
        gifts.withColumn("sent_month", period_start("sent_at", "month")),
        ["sender_user_id", "sent_month"],
        cents=sum_or_zero("final_amount_cents", col("was_accepted")),
    )
    age = calendar_months_between("first_active_at", "sent_month")
    activity = (
        context.attach(sender_months, "first_active_at", "sender_segment")
        .filter("first_active_at IS NOT NULL")
        .withColumn("cohort_month", period_start("first_active_at", "month"))
        .withColumn("age_months", when(age < 0, 0).otherwise(age))
    )
    # Each sender has at most one row per month. Flagging first rows lets sums replace distinct counts.
    sender_window = Window.partitionBy("sender_user_id").orderBy("age_months")
    is_new_age = ~col("age_months").eqNullSafe(lag("age_months").over(sender_window))
    flags = {
        "joined": (row_number().over(sender_window) == 1).cast("int"),
        "active_senders": is_new_age.cast("int"),
    }
    age_totals = sum_by_group(
        activity.withColumns(flags), [*COHORT_KEY, "age_months"], [*flags, "cents"]
    )

    cohort_window = Window.partitionBy(*COHORT_KEY)
    with_cohort_size = age_totals.withColumn(
        "cohort_senders", F.sum("joined").over(cohort_window)
    )
    age_range = (lit(0), calendar_months_between("cohort_month", lit(settings.as_of)))
    curves = fill_gaps(
        with_cohort_size,
        COHORT_KEY,
        "age_months",
        age_range,
        ["active_senders", "cents"],
    )
    cumulative_cents = F.sum("cents").over(cohort_window.orderBy("age_months"))
    return curves.select(
        *COHORT_KEY,
        "age_months",
        "cohort_senders",
        "active_senders",
        expr("active_senders / cohort_senders AS retention"),
        cumulative_cents.alias("cumulative_cents"),
        (cents_to_dollars(cumulative_cents) / col("cohort_senders")).alias(
            "usd_per_sender"
        ),
    )


def launch_window_comparison(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    launch: DateRange = LAUNCH_WINDOW,
    control: DateRange = CONTROL_WINDOW,
) -> DataFrame:
    """Compare the 180-day value of senders acquired in the launch and control windows."""
    return compare_windows(
        Models.open(spark, source, settings).fct_sender_ltv, launch, control
    )


def compare_windows(ltv: DataFrame, launch: DateRange, control: DateRange) -> DataFrame:
    """Return the lift and its unequal-variance (Welch) standard error, one row per segment."""
    first_active_date = to_date("first_active_at")
    cents = dollars_to_cents("gmv_first_180d_usd")
    groups = ltv.select(
        "sender_segment",
        when(first_active_date.between(*launch), cents).alias("launch"),
        when(first_active_date.between(*control), cents).alias("control"),
    )
    lift_variance = sum(
        try_divide(var_samp(group), F.count(group)) for group in ("launch", "control")
    )
    return aggregate(
        groups.filter("launch IS NOT NULL OR control IS NOT NULL"),
        ["sender_segment"],
        launch_senders=F.count("launch"),
        control_senders=F.count("control"),
        launch_mean_usd=cents_to_dollars(avg("launch")),
        control_mean_usd=cents_to_dollars(avg("control")),
        lift_usd=cents_to_dollars(avg("launch") - avg("control")),
        standard_error_usd=cents_to_dollars(sqrt(lift_variance)),
    )


def sender_activation(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report how many senders per cohort have a first gift accepted within 7, 30 and 90 days."""
    models = Models.open(spark, source, settings)
    return compute_activation_rates(models.gifts, models.context, models.settings)


def compute_activation_rates(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    days: Sequence[int] = (7, 30, 90),
) -> DataFrame:
    """Return the activation rate per cohort and window length in calendar ``days``.

    Each rate covers only senders observed for the full window. A pending acceptance has no
    timestamp yet, so it does not count as an activation.
    """
    accepted_at = when(~lifecycle.is_pending("accepted", settings), col("accepted_at"))
    batches = context.totals(
        gifts, ["batch_id", "sender_user_id"], accepted_at=F.min(accepted_at)
    )
    senders = context.totals(
        batches,
        ["sender_user_id", "first_active_at", "sender_segment"],
        activated_at=F.min("accepted_at"),
    )
    observations = senders.filter("first_active_at IS NOT NULL").withColumns(
        {
            "cohort_month": period_start("first_active_at", "month"),
            "within_days": explode(lit(list(days)).cast("array<long>")),
        }
    )
    is_observed = datediff(lit(settings.as_of), "first_active_at") >= col("within_days")
    activated_in_window = datediff("activated_at", "first_active_at") <= col(
        "within_days"
    )
    activation_counts = aggregate(
        observations,
        [*COHORT_KEY, "within_days"],
        senders_observed=count_if(is_observed),
        senders_activated=count_if(is_observed & activated_in_window),
    )
    return activation_counts.withColumn(
        "activation_rate", try_divide("senders_activated", "senders_observed")
    )


def signup_anchor_comparison(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report how cohorts and early value change when anchored on signup instead of first batch."""
    models = Models.open(spark, source, settings)
    return compare_sender_anchors(models.gifts, models.context, models.settings)


def compare_sender_anchors(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Return the early value under both anchors, one row per segment and ``signup_timing``.

    Amounts cover only ``senders_compared``, whose windows are complete under both anchors. An
    incomplete window would confound the anchor's effect with sender age. Other senders are counted
    in ``senders_too_young`` or have no signup timestamp. ``cents_before_signup`` is revenue that a
    window starting at signup would exclude entirely.
    """
    days = settings.value_window_days
    is_accepted = col("was_accepted")
    is_before_signup = col("sent_at") < col("user_created_at")
    in_signup_window = ~is_before_signup & (
        col("sent_at") < add_days("user_created_at", days)
    )
    revenue_aggs = {
        "first_batch_window_cents": sum_or_zero(
            "final_amount_cents", is_accepted & sent_within(days)
        ),
        "signup_window_cents": sum_or_zero(
            "final_amount_cents", is_accepted & in_signup_window
        ),
        "cents_before_signup": sum_or_zero(
            "final_amount_cents", is_accepted & is_before_signup
        ),
    }
    anchor_cols = ("sender_user_id", "first_active_at", "user_created_at")
    senders = context.totals(
        context.attach(gifts, *anchor_cols).filter("first_active_at IS NOT NULL"),
        [*anchor_cols, "sender_segment"],
        **revenue_aggs,
    )
    signup_timing = (
        when(isnull("user_created_at"), "unknown")
        .when(col("user_created_at") > col("first_active_at"), "after_first_batch")
        .otherwise("before_first_batch")
    )
    is_comparable = window_is_complete(settings) & window_is_complete(
        settings, "user_created_at"
    )
    return aggregate(
        senders.withColumn("signup_timing", signup_timing),
        ["sender_segment", "signup_timing"],
        sender_count=F.count("*"),
        senders_changing_cohort=count_if(
            calendar_months_between("user_created_at", "first_active_at") != 0
        ),
        senders_compared=count_if(is_comparable),
        senders_too_young=count_if(isnotnull("user_created_at") & ~is_comparable),
        **{name: sum_or_zero(name, is_comparable) for name in revenue_aggs},
    )
