"""Account management reports: Q4 pacing, company health, GMV concentration and batch performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    median,
    month,
    regr_slope,
    row_number,
    to_date,
    try_divide,
    when,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import ratio_if_positive, sum_or_zero
from giftwright.functions.times import calendar_months_between
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import sum_by_group, aggregate
from giftwright.operators.joins import lookup
from giftwright.operators.marts import GIFT_INPUTS, filter_booked_gifts
from giftwright.operators.ordering import with_running_totals
from giftwright.operators.segmentation import classify_companies
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Warehouse

# Inclusive month ranges for the pre-peak period and the peak season.
PRE_PEAK_MONTHS = (8, 10)
PEAK_MONTHS = (10, 12)
# Slopes within this tolerance of 0 are treated as floating-point error.
FLAT_TREND_TOLERANCE = 1e-12


def q4_readiness_pacing(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compare each company's August-October GMV year over year and flag those falling behind."""
    models = Models.open(spark, source, settings)
    return project_fourth_quarter(
        models.gifts, models.context, models.settings.as_of.year
    )


def project_fourth_quarter(
    gifts: DataFrame, context: DimensionContext, year: int
) -> DataFrame:
    """Project Q4 GMV per company using the prior year's ratio of Q4 to pre-peak GMV."""
    accepted_year = F.year("accepted_date")

    def period_gmv_cents(target_year: int, months: tuple[int, int] = (1, 12)) -> Column:
        in_period = (accepted_year == target_year) & month("accepted_date").between(
            *months
        )
        return sum_or_zero("final_amount_cents", in_period)

    companies = context.totals(
        filter_booked_gifts(gifts).filter(accepted_year.between(year - 1, year)),
        ["company_id"],
        prior_year_cents=period_gmv_cents(year - 1),
        prior_run_up_cents=period_gmv_cents(year - 1, PRE_PEAK_MONTHS),
        prior_q4_cents=period_gmv_cents(year - 1, PEAK_MONTHS),
        run_up_cents=period_gmv_cents(year, PRE_PEAK_MONTHS),
    )
    pre_peak = col("run_up_cents")
    prior_pre_peak = col("prior_run_up_cents")
    prior_peak = col("prior_q4_cents").cast("double")
    return companies.filter("company_id IS NOT NULL").withColumns(
        {
            "prior_q4_share": ratio_if_positive(prior_peak, col("prior_year_cents")),
            "projected_q4_cents": ratio_if_positive(
                pre_peak * prior_peak, prior_pre_peak
            ),
            "is_behind": (prior_peak > 0) & (pre_peak < prior_pre_peak),
        }
    )


def fct_company_health(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Write each company's LTV, send cadence, swap rate and acceptance trend for renewal planning."""
    models = Models.open(spark, source, settings)
    health = compute_health_metrics(models.gifts, models.context, models.settings)
    return Warehouse(spark, destination).replace("fct_company_health", health)


def compute_health_metrics(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    **extra_metrics: Column,
) -> DataFrame:
    """Return one row of health metrics per company.

    Gifts are pre-aggregated by send date, so window partitions hold one row per day at any volume.
    """
    was_accepted = col("was_accepted")
    measures = {
        "ltv_cents": sum_or_zero("final_amount_cents", was_accepted),
        "accepted": count_if(was_accepted),
        "swapped": count_if(was_accepted & col("was_swapped")),
        **lifecycle.matured_counts(settings),
    }
    sender_days = context.totals(
        gifts.withColumn("sent_date", to_date("sent_at")),
        ["company_id", "sender_user_id", "sent_date"],
        **measures,
    ).filter("company_id IS NOT NULL")
    day_number = row_number().over(
        Window.partitionBy("sender_user_id").orderBy("sent_date")
    )
    company_days = sum_by_group(
        sender_days.withColumn("new_senders", (day_number == 1).cast("int")),
        ["company_id", "sent_date"],
        ["new_senders", *measures],
    )

    as_of = lit(settings.as_of)
    prev_sent_date = lag("sent_date").over(
        Window.partitionBy("company_id").orderBy("sent_date")
    )
    month_window = Window.partitionBy("company_id", "month")
    month_rate = try_divide(
        F.sum("matured_accepted").over(month_window),
        F.sum("matured_sent").over(month_window),
    )
    is_first_in_month = row_number().over(month_window.orderBy("sent_date")) == 1
    daily_metrics = company_days.withColumns(
        {
            "gap": datediff("sent_date", prev_sent_date),
            "month": calendar_months_between(as_of, "sent_date"),
        }
    ).withColumn("month_rate", when(is_first_in_month, month_rate))

    slope = regr_slope("month_rate", "month")
    metrics = {
        "sender_count": F.sum("new_senders"),
        "ltv_cents": F.sum("ltv_cents"),
        "send_days": count("sent_date"),
        "median_gap_days": median("gap"),
        "days_since_last_send": datediff(as_of, F.max("sent_date")).cast("long"),
        "swap_rate": try_divide(F.sum("swapped"), F.sum("accepted")),
        "acceptance_trend": when(F.abs(slope) <= FLAT_TREND_TOLERANCE, 0.0).otherwise(
            slope
        ),
        **extra_metrics,
    }
    companies = context.attach(
        aggregate(daily_metrics, ["company_id"], **metrics), "sender_segment"
    )
    return companies.select("company_id", "sender_segment", *metrics)


def company_gmv_pareto(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Rank companies by gift volume, with cumulative shares to show concentration."""
    models = Models.open(spark, source, settings)
    return rank_companies(models.gifts, models.context)


def rank_companies(gifts: DataFrame, context: DimensionContext) -> DataFrame:
    """Return one row per company, ranked by GMV and by volume. Both rankings are distributed."""
    companies = context.totals(
        gifts,
        ["company_id"],
        gift_count=count("*"),
        gmv_cents=sum_or_zero("final_amount_cents", lifecycle.is_booked()),
    ).filter("company_id IS NOT NULL")
    with_sort_keys = companies.selectExpr(
        "*", "-gmv_cents AS by_gmv", "-gift_count AS by_volume"
    )
    ranked_by_gmv = with_running_totals(
        with_sort_keys, [], ["by_gmv", "company_id"], {"gmv_rank": lit(1)}
    )
    ranked_by_volume = with_running_totals(
        ranked_by_gmv,
        [],
        ["by_volume", "company_id"],
        {"volume_rank": lit(1), "gifts": col("gift_count"), "cents": col("gmv_cents")},
    )
    return ranked_by_volume.selectExpr(
        *companies.columns,
        "volume_rank",
        "gmv_rank",
        "try_divide(gifts, gifts_overall) AS cumulative_gift_share",
        "try_divide(cents, cents_overall) AS cumulative_gmv_share",
    )


def batch_performance(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report each batch's size and outcomes, compared with the company's other batches."""
    models = Models.open(spark, source, settings)
    return compute_batch_acceptance_rates(
        models.stg_gift_batches, models.gifts, models.context, models.settings
    )


def compute_batch_acceptance_rates(
    batches: DataFrame, gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Return one row per batch with its acceptance rate and the company's rate excluding it."""
    output_measures = {
        "gifts_in_batch": count("*"),
        "gifts_opened": count_if("was_opened"),
        "gifts_accepted": count_if("was_accepted"),
        "gmv_cents": sum_or_zero("final_amount_cents", lifecycle.is_booked()),
    }
    measures = output_measures | lifecycle.matured_counts(settings)
    batch_companies = context.attach(batches, "company_id").select(
        "batch_id", "company_id"
    )
    joined = batch_companies.join(
        aggregate(gifts, ["batch_id"], **measures), "batch_id", "left"
    )
    batch_totals = materialize(joined.fillna(0, list(measures)))
    company_totals = aggregate(
        batch_totals,
        ["company_id"],
        sent=F.sum("matured_sent"),
        accepted=F.sum("matured_accepted"),
    )
    return lookup(batch_totals, company_totals, "company_id").selectExpr(
        "batch_id",
        "company_id",
        *output_measures,
        "try_divide(matured_accepted, matured_sent) AS acceptance_rate",
        "try_divide(accepted - matured_accepted, sent - matured_sent) AS other_batches_rate",
    )


def repeated_gift_impact(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """List the companies whose volume, GMV or segment is distorted by duplicate gift rows."""
    models = Models.open(spark, source, settings)
    return measure_duplicate_impact(models.gifts, models.context, models.settings)


def measure_duplicate_impact(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Return one row per company with duplicate gifts. The marts do not deduplicate these rows."""
    is_booked = lifecycle.is_booked()
    duplicate_count = col("copies") - 1
    companies = classify_companies(
        aggregate(gifts, GIFT_INPUTS, copies=count("*")),
        context,
        settings,
        surplus_rows=F.sum(duplicate_count),
        distinct_gmv_cents=sum_or_zero("final_amount_cents", is_booked),
        surplus_gmv_cents=sum_or_zero(
            duplicate_count * col("final_amount_cents"), is_booked
        ),
    )
    affected_companies = companies.filter(
        "company_id IS NOT NULL AND surplus_rows > 0"
    ).selectExpr(
        "company_id",
        "total_gifts_sent AS distinct_gifts",
        "surplus_rows",
        "distinct_gmv_cents",
        "surplus_gmv_cents",
        "sender_segment AS segment_without_repeats",
    )
    return context.attach(affected_companies, "sender_segment")
