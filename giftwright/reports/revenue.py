"""Gross merchandise value (GMV) reports by period, category, year and product."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    make_date,
    median,
    struct,
    to_date,
    try_divide,
    when,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import (
    cents_to_dollars,
    coalesce_zero,
    ratio_if_positive,
    sum_or_zero,
)
from giftwright.functions.times import calendar_months_between, period_start
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import (
    sum_by_group,
    aggregate,
    fill_gaps,
    explode_variants,
    share_of_total,
)
from giftwright.operators.marts import filter_booked_gifts
from giftwright.plans.models import Models
from giftwright.settings import Settings

ROLLUP_GRAINS = ("day", "week", "month")


def gmv_rollup(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Roll the GMV mart up to days, weeks and months per segment, for dashboards."""
    models = Models.open(spark, source, settings)
    return roll_up_gmv(models.fct_gmv_daily, models.settings)


def roll_up_gmv(mart: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate GMV by grain, period and segment, flagging periods inflated by pending gifts."""
    measures = ["gifts_accepted", "gifts_swapped", "gmv_cents"]
    snapshot = lit(settings.snapshot_at)
    periods = mart.select(
        "sender_segment",
        *measures,
        explode_variants(
            {
                "grain": lit(grain),
                "period_start": period_start("accepted_date", grain),
                "snapshot_period": period_start(snapshot, grain),
            }
            for grain in ROLLUP_GRAINS
        ),
    )
    return aggregate(
        periods,
        ["grain", "period_start", "sender_segment"],
        **{name: sum_or_zero(name) for name in measures},
        gmv_usd=cents_to_dollars(sum_or_zero("gmv_cents")),
        holds_snapshot_day=expr("bool_or(period_start = snapshot_period)"),
    )


def gmv_category_mix(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Show each product category's share of its segment's GMV."""
    models = Models.open(spark, source, settings)
    return compute_gmv_by_category(models.gifts, models.context)


def compute_gmv_by_category(gifts: DataFrame, context: DimensionContext) -> DataFrame:
    """Compute GMV per segment and category, with its share of the segment total."""
    category_totals = context.totals(
        context.attach(filter_booked_gifts(gifts), "category"),
        ["sender_segment", "category"],
        gifts_accepted=count("*"),
        gmv_cents=sum_or_zero("final_amount_cents"),
    )
    return category_totals.withColumn(
        "gmv_share", share_of_total("gmv_cents", ["sender_segment"])
    )


def gmv_anchor_comparison(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Show how monthly GMV shifts when attributed to send or batch date instead of acceptance."""
    models = Models.open(spark, source, settings)
    return compare_gmv_date_bases(models.gifts, models.context)


def compare_gmv_date_bases(gifts: DataFrame, context: DimensionContext) -> DataFrame:
    """Return GMV per month and segment, attributed by acceptance, send and batch creation date."""
    booked_gifts = filter_booked_gifts(gifts).withColumns(
        {
            f"{stage}_month": period_start(f"{stage}_at", "month")
            for stage in ("accepted", "sent")
        }
    )
    batch_totals = context.totals(
        booked_gifts,
        [
            "batch_id",
            "accepted_month",
            "sent_month",
            "batch_created_at",
            "sender_segment",
        ],
        cents=sum_or_zero("final_amount_cents"),
    )
    date_bases = {
        "by_accepted_cents": col("accepted_month"),
        "by_sent_cents": col("sent_month"),
        "by_batch_cents": period_start("batch_created_at", "month"),
    }
    bookings = batch_totals.select(
        "sender_segment",
        "cents",
        explode_variants(
            {"anchor": lit(name), "month_start": month}
            for name, month in date_bases.items()
        ),
    )
    return aggregate(
        bookings,
        ["month_start", "sender_segment"],
        **{name: sum_or_zero("cents", col("anchor") == name) for name in date_bases},
    )


def gmv_year_over_year(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compare monthly GMV year over year, split by gained, lost and continuing companies."""
    models = Models.open(spark, source, settings)
    return build_yoy_bridge(models.gifts, models.context, models.settings.as_of.year)


def build_yoy_bridge(
    gifts: DataFrame, context: DimensionContext, year: int
) -> DataFrame:
    """Build a year-over-year GMV bridge for each segment and month of ``year``."""
    accepted_year = F.year("accepted_date")
    booked_gifts = (
        filter_booked_gifts(gifts)
        .filter(accepted_year.between(year - 1, year))
        .withColumn(
            "month_start", make_date(lit(year), F.month("accepted_date"), lit(1))
        )
    )
    # A year's sum is null if the company has no gifts in that month.
    company_totals = context.totals(
        booked_gifts,
        ["company_id", "month_start"],
        this_year=F.sum(
            when(accepted_year == year, coalesce_zero("final_amount_cents"))
        ),
        last_year=F.sum(
            when(accepted_year < year, coalesce_zero("final_amount_cents"))
        ),
    )
    current_gmv = sum_or_zero("this_year")
    prior_gmv = sum_or_zero("last_year")
    return aggregate(
        context.attach(
            company_totals.filter("company_id IS NOT NULL"), "sender_segment"
        ),
        ["month_start", "sender_segment"],
        gmv_cents=current_gmv,
        prior_gmv_cents=prior_gmv,
        growth=ratio_if_positive(current_gmv - prior_gmv, prior_gmv),
        gained_cents=sum_or_zero("this_year", isnull("last_year")),
        lost_cents=sum_or_zero("last_year", isnull("this_year")),
        continuing_change_cents=sum_or_zero(col("this_year") - col("last_year")),
    )


def gmv_seasonality(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Decompose monthly GMV into trend and seasonality to separate growth from the Q4 peak."""
    models = Models.open(spark, source, settings)
    return decompose_monthly_gmv(models.gifts, models.context, models.settings)


def decompose_monthly_gmv(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Decompose GMV for each complete month since a segment's first, excluding pending acceptances.

    The trend is a centred 12-month moving average, so it is null for the first and last six months.
    The seasonal index is a calendar month's mean ratio to trend; covering all months requires two
    years of data. ``season_ratios`` counts those ratios; with one, adjusted GMV equals the trend.
    """
    # Months are indexed as negative offsets from the first incomplete month.
    open_month = lit((settings.as_of + timedelta(days=1)).replace(day=1))
    non_pending_gifts = filter_booked_gifts(gifts).filter(
        ~lifecycle.is_pending("accepted", settings)
    )
    sparse_monthly = context.totals(
        non_pending_gifts.withColumn(
            "month", calendar_months_between(open_month, "accepted_date").cast("int")
        ),
        ["sender_segment", "month"],
        gmv_cents=sum_or_zero("final_amount_cents"),
    )
    month_range = (col("month"), lit(-1))
    monthly = fill_gaps(
        sparse_monthly, ["sender_segment"], "month", month_range, ["gmv_cents"]
    )

    segment_window = Window.partitionBy("sender_segment").orderBy("month")
    weighted_sum = sum(
        F.sum("gmv_cents").over(segment_window.rowsBetween(n - 6, n + 5))
        for n in (0, 1)
    )
    has_full_window = count("*").over(segment_window.rowsBetween(-6, 6)) == 13
    with_trend = monthly.select(
        add_months(open_month, "month").alias("month_start"),
        "sender_segment",
        "gmv_cents",
        when(has_full_window, weighted_sum / 24).alias("trend_cents"),
    )
    gmv_cents = col("gmv_cents")
    seasonal_window = Window.partitionBy("sender_segment", F.month("month_start"))
    ratio_to_trend = ratio_if_positive(gmv_cents, col("trend_cents"))
    seasonal_index = avg(ratio_to_trend).over(seasonal_window)
    return with_trend.withColumns(
        {
            "season_index": seasonal_index,
            "season_ratios": count(ratio_to_trend).over(seasonal_window),
            "adjusted_cents": ratio_if_positive(gmv_cents, seasonal_index),
        }
    )


def swap_price_gap(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Show each product's swap rate and the gap between the final amount and list price."""
    models = Models.open(spark, source, settings)
    return measure_swaps(models.lifecycles, models.stg_products)


def measure_swaps(gifts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute swap metrics per product, pre-aggregating by amount before joining list prices."""
    charges = aggregate(
        filter_booked_gifts(gifts),
        ["product_id", "was_swapped", "final_amount_cents"],
        gifts=count("*"),
    )
    swapped = col("was_swapped")
    price_gap = col("final_amount_cents") - col("list_price_cents")
    return aggregate(
        charges.join(products, "product_id"),
        ["product_id", "brand_name", "category", "list_price_cents"],
        gifts_accepted=F.sum("gifts"),
        gifts_swapped=sum_or_zero("gifts", swapped),
        swap_rate=sum_or_zero("gifts", swapped) / F.sum("gifts"),
        swaps_up=sum_or_zero("gifts", swapped & (price_gap > 0)),
        swaps_down=sum_or_zero("gifts", swapped & (price_gap < 0)),
        swap_gap_cents=sum_or_zero(price_gap * col("gifts"), swapped),
        unexplained_gaps=sum_or_zero("gifts", ~swapped & (price_gap != 0)),
    )


def censored_gmv_impact(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Show daily GMV with and without gifts censored at the snapshot."""
    models = Models.open(spark, source, settings)
    return compare_censored_gmv(models.lifecycles, models.settings)


def compare_censored_gmv(gifts: DataFrame, settings: Settings) -> DataFrame:
    """Return total, non-pending and uncensored GMV per acceptance date.

    Excluding pending acceptances removes only the spike on the snapshot date. Excluding all
    censored gifts also removes correctly dated revenue whose shipment or delivery was pending.
    """
    daily = aggregate(
        filter_booked_gifts(gifts),
        ["accepted_date"],
        gifts_accepted=count("*"),
        gmv_cents=sum_or_zero("final_amount_cents"),
        gmv_exact_time_cents=sum_or_zero(
            "final_amount_cents", ~lifecycle.is_pending("accepted", settings)
        ),
        gmv_uncensored_cents=sum_or_zero(
            "final_amount_cents", ~col("is_lifecycle_censored")
        ),
    )
    return daily.withColumn("share_of_total", share_of_total("gmv_cents"))


def year_end_distortion(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Show how much censored gifts inflate daily, weekly, monthly and yearly GMV per segment."""
    models = Models.open(spark, source, settings)
    return measure_censoring_impact(models.gifts, models.context, models.settings)


def measure_censoring_impact(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Break down GMV for each grain, segment and period that contains a censored gift.

    ``pending_cents`` covers acceptances timestamped at the snapshot. ``other_censored_cents`` is
    correctly dated GMV that a censoring filter would also exclude. ``typical_cents`` is the median
    GMV of the uncensored periods.
    """
    is_censored = col("is_lifecycle_censored")
    is_pending = lifecycle.is_pending("accepted", settings)
    measures = {
        "censored_gifts": count_if(is_censored),
        "gmv_cents": sum_or_zero("final_amount_cents"),
        "pending_cents": sum_or_zero("final_amount_cents", is_pending),
        "other_censored_cents": sum_or_zero(
            "final_amount_cents", is_censored & ~is_pending
        ),
        "uncensored_cents": sum_or_zero("final_amount_cents", ~is_censored),
    }
    daily = context.totals(
        filter_booked_gifts(gifts), ["accepted_date", "sender_segment"], **measures
    )
    grains = explode_variants(
        {"grain": lit(grain), "period_start": period_start("accepted_date", grain)}
        for grain in (*ROLLUP_GRAINS, "year")
    )
    group_keys = ["grain", "period_start", "sender_segment"]
    periods = sum_by_group(daily.select("*", grains), group_keys, measures)
    uncensored_period_gmv = expr("if(censored_gifts = 0, gmv_cents, NULL)")
    median_gmv = median(uncensored_period_gmv).over(
        Window.partitionBy("grain", "sender_segment")
    )
    impact_metrics = {
        "pending_share": try_divide("pending_cents", "gmv_cents"),
        "typical_cents": median_gmv,
        "times_typical": try_divide("gmv_cents", median_gmv),
    }
    return (
        periods.withColumns(impact_metrics)
        .filter("censored_gifts > 0")
        .drop("censored_gifts")
    )


def censored_gmv_reallocation(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Reallocate pending GMV from the snapshot date to its expected acceptance dates."""
    models = Models.open(spark, source, settings)
    return allocate_pending_gmv(models.lifecycles, models.settings)


def allocate_pending_gmv(gifts: DataFrame, settings: Settings) -> DataFrame:
    """Allocate pending GMV to expected dates using matured gifts' acceptance lag distribution.

    A single pass aggregates gifts to one row per lag and one per pending send date. Both are
    bounded by the date range, so the remaining steps run on a small table.
    """
    is_pending = lifecycle.is_pending("accepted", settings)
    lag = datediff("accepted_at", "sent_at")
    group_keys = {
        "is_pending": is_pending,
        "sent_date": when(is_pending, to_date("sent_at")),
        "lag": when(~is_pending & lifecycle.is_matured(settings) & (lag >= 0), lag),
    }
    summary = aggregate(
        filter_booked_gifts(gifts).withColumns(group_keys),
        group_keys,
        gifts=count("*"),
        cents=sum_or_zero("final_amount_cents"),
    )
    lag_bucket = when(isnotnull("lag"), struct("lag", col("gifts").alias("weight")))
    with_lags = summary.withColumn(
        "lags", collect_list(lag_bucket).over(Window.partitionBy())
    )

    snapshot_date = lit(settings.snapshot_at.date())
    future_lags = F.filter(
        "lags", lambda bucket: date_add("sent_date", bucket["lag"]) > snapshot_date
    )
    allocations = (
        with_lags.filter("is_pending")
        .withColumn("ahead", future_lags)
        .selectExpr(
            "sent_date",
            "gifts",
            "cents",
            "aggregate(ahead, 0L, (so_far, option) -> so_far + option.weight) AS all_weight",
            "inline_outer(ahead)",
        )
    )
    share = expr("coalesce(weight / all_weight, 1)")
    expected_date = coalesce(date_add("sent_date", "lag"), snapshot_date)
    return aggregate(
        allocations.withColumn("expected_date", expected_date),
        ["expected_date"],
        expected_gifts=F.sum(share * col("gifts")),
        expected_cents=F.sum(share * col("cents")),
    )
