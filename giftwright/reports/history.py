"""Point-in-time segment reports. The marts, by contrast, apply the current segment to all dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    expr,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    to_date,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import sum_or_zero
from giftwright.functions.times import period_start
from giftwright.operators import segmentation
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import aggregate, explode_variants
from giftwright.operators.marts import filter_booked_gifts
from giftwright.operators.segmentation import MASS_OUTREACH, TARGETED
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize_result
from giftwright.sources.warehouse import Warehouse

# The first month of business.
HISTORY_START = date(2024, 1, 1)


def segment_drift(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Find companies drifting toward bulk sending by classifying each quarter independently."""
    models = Models.open(spark, source, settings)
    return classify_quarters(models.gifts, models.context, models.settings)


def classify_quarters(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Return each company's segment for every quarter in which it sent gifts."""
    with_quarter = gifts.withColumn("quarter_start", period_start("sent_at", "quarter"))
    classified = segmentation.classify_companies(
        with_quarter, context, settings, ["quarter_start"]
    )
    company_window = Window.partitionBy("company_id").orderBy("quarter_start")
    has_drifted = col("previous_segment").eqNullSafe(TARGETED) & (
        col("sender_segment") == MASS_OUTREACH
    )
    return (
        segmentation.build_segment_table(classified, ["quarter_start"])
        .filter("company_id IS NOT NULL AND quarter_start IS NOT NULL")
        .withColumn("previous_segment", lag("sender_segment").over(company_window))
        .withColumn("drifted_to_bulk", has_drifted)
    )


def segment_history(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Write each company's segment history as an SCD Type 2 table for point-in-time reporting."""
    models = Models.open(spark, source, settings)
    labels = classify_month_ends(models.gifts, models.context, models.settings)
    return Warehouse(spark, destination).replace(
        "segment_history", build_segment_intervals(labels)
    )


def classify_month_ends(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    start: date = HISTORY_START,
) -> DataFrame:
    """Classify each company at every month end where its segment could change, in a single pass."""
    deltas = _compute_monthly_deltas(
        _aggregate_batches_by_month(gifts, context, settings, start), settings
    )
    running_window = Window.partitionBy("company_id").orderBy("month_end")
    measures = [
        name for name in deltas.columns if name not in ("company_id", "month_end")
    ]
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )
    label = segmentation.label_from_counts(settings.rule)
    return running_totals.select(
        "company_id", "month_end", label.alias("sender_segment")
    )


def _aggregate_batches_by_month(
    gifts: DataFrame, context: DimensionContext, settings: Settings, start: date
) -> DataFrame:
    """Count each batch's gifts by send month and maturity month, both keyed by month end."""

    def to_month_end(day: Column) -> Column:
        return last_day(greatest(day, lit(start)))

    with_month_ends = gifts.filter("sent_at IS NOT NULL").withColumns(
        {
            "sent_by": to_month_end(to_date("sent_at")),
            "matured_by": to_month_end(date_add("sent_at", settings.maturity_days)),
        }
    )
    return context.totals(
        with_month_ends,
        [*segmentation.BATCH_KEY, "sent_by", "matured_by"],
        gifts=count("*"),
        sound=count_if(lifecycle.has_valid_lifecycle()),
        accepted=count_if(lifecycle.is_booked()),
    ).filter("company_id IS NOT NULL")


def _compute_monthly_deltas(batch_months: DataFrame, settings: Settings) -> DataFrame:
    """Compute the monthly increments to each company's segmentation inputs."""
    rule = settings.rule
    running_size = F.sum("gifts").over(
        Window.partitionBy("batch_id").orderBy("sent_by", "matured_by")
    )
    events = batch_months.withColumn("size", running_size).select(
        "*",
        explode_variants(
            {"is_send": lit(date_col == "sent_by"), "month_end": col(date_col)}
            for date_col in ("sent_by", "matured_by")
        ),
    )
    is_send = col("is_send")
    prev_size = col("size") - col("gifts")
    crosses_bulk_threshold = (prev_size < max(rule.bulk_median, 1)) & (
        col("size") >= rule.bulk_median
    )
    return aggregate(
        events.filter(col("month_end") <= settings.as_of),
        ["company_id", "month_end"],
        total_gifts_sent=sum_or_zero("gifts", is_send),
        batches=count_if(is_send & (prev_size == 0)),
        bulk_batches=count_if(is_send & crosses_bulk_threshold),
        matured_sent=sum_or_zero("sound", ~is_send),
        matured_accepted=sum_or_zero("accepted", ~is_send),
    )


def build_segment_intervals(labels: DataFrame) -> DataFrame:
    """Collapse month-end labels into validity intervals with an exclusive ``valid_to``."""
    company_window = Window.partitionBy("company_id").orderBy("month_end")
    return (
        labels.withColumn("previous", lag("sender_segment").over(company_window))
        .filter("previous IS DISTINCT FROM sender_segment")
        .withColumn("valid_to", lead("month_end").over(company_window))
        .selectExpr(
            "company_id",
            "month_end AS valid_from",
            "valid_to",
            "sender_segment",
            "valid_to IS NULL AS is_current",
        )
    )


def gmv_by_historical_segment(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report how much of each month's GMV has changed segment since that month closed."""

    def build_report() -> DataFrame:
        models = Models.open(spark, source, settings).for_several_passes()
        intervals = build_segment_intervals(
            classify_month_ends(models.gifts, models.context, models.settings)
        )
        return attribute_gmv_to_historical_segments(
            models.gifts, intervals, models.context
        )

    return materialize_result(build_report)


def attribute_gmv_to_historical_segments(
    gifts: DataFrame, intervals: DataFrame, context: DimensionContext
) -> DataFrame:
    """Aggregate GMV by acceptance month, month-end segment (``segment_then``) and current segment.

    Gifts are pre-aggregated by company and month, so the range join has few rows per join key.
    """
    monthly_totals = context.totals(
        filter_booked_gifts(gifts).withColumn(
            "month_start", period_start("accepted_date", "month")
        ),
        ["company_id", "month_start"],
        gifts_accepted=count("*"),
        gmv_cents=sum_or_zero("final_amount_cents"),
    ).filter("company_id IS NOT NULL")
    history = intervals.withColumnsRenamed(
        {"company_id": "owner", "sender_segment": "segment_then"}
    )
    join_condition = expr("""company_id = owner AND valid_from <= last_day(month_start)
            AND (is_current OR last_day(month_start) < valid_to)""")
    return aggregate(
        context.attach(
            monthly_totals.join(history, join_condition, "left"), "sender_segment"
        ),
        ["month_start", "segment_then", "sender_segment"],
        company_count=count("*"),
        gifts_accepted=F.sum("gifts_accepted"),
        gmv_cents=F.sum("gmv_cents"),
    )
