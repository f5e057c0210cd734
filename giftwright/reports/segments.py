"""Reports on the segmentation rule: segment distribution, audit and threshold sensitivity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import coalesce_zero, sum_or_zero
from giftwright.operators import segmentation
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import (
    sum_by_group,
    aggregate,
    share_of_total,
    union_all,
)
from giftwright.operators.joins import lookup
from giftwright.operators.segmentation import MASS_OUTREACH
from giftwright.plans.models import Models
from giftwright.settings import Settings

# Candidate thresholds for the sweep, chosen around the defaults.
THRESHOLD_GRID = {
    "min_gifts": (50, 100, 200),
    "bulk_median": (25, 50, 100),
    "max_rate_percent": (10, 20, 30),
}


def segment_concentration(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report each segment's share of companies, gifts and GMV, and its acceptance rate."""
    models = Models.open(spark, source, settings)
    return summarize_segments(models.gifts, models.context, models.settings)


def summarize_segments(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Return totals and shares per segment. Gifts without a company get a null segment."""
    companies = _companies_with_gmv(gifts, context, settings).withColumn(
        "sender_segment",
        expr("CASE WHEN company_id IS NOT NULL THEN sender_segment END"),
    )
    segments = aggregate(
        companies,
        ["sender_segment"],
        company_count=count("company_id"),
        gift_count=F.sum("total_gifts_sent"),
        gmv_cents=F.sum("gmv_cents"),
        acceptance_rate=try_divide(F.sum("matured_accepted"), F.sum("matured_sent")),
    )
    return segments.select(
        "sender_segment",
        "company_count",
        "gift_count",
        "gmv_cents",
        share_of_total("company_count").alias("company_share"),
        share_of_total("gift_count").alias("gift_share"),
        share_of_total("gmv_cents").alias("gmv_share"),
        "acceptance_rate",
    )


def threshold_calibration(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report statistics that show how close each segment is to the rule's thresholds."""
    models = Models.open(spark, source, settings)
    return calibrate_thresholds(models.gifts, models.context, models.settings)


def calibrate_thresholds(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Return volume, batch size and acceptance rate statistics, one row per segment."""
    classified = segmentation.classify_companies(gifts, context, settings)
    companies = classified.filter("company_id IS NOT NULL")
    acceptance_rate = try_divide("matured_accepted", "matured_sent")
    company_stats = aggregate(
        companies,
        ["sender_segment"],
        company_count=count("*"),
        mean_company_rate=avg(acceptance_rate),
        min_company_rate=F.min(acceptance_rate),
        min_company_gifts=F.min("total_gifts_sent"),
    )
    size_counts = aggregate(
        segmentation.batch_sizes(gifts, context),
        ["company_id", "gifts_in_batch"],
        batches=count("*"),
    )
    company_segments = companies.select("company_id", "sender_segment")
    segmented_counts = lookup(size_counts, company_segments, "company_id", "inner")
    histogram = sum_by_group(
        segmented_counts, ["sender_segment", "gifts_in_batch"], ["batches"]
    )
    batch_stats = aggregate(
        segmentation.with_size_percentile(histogram, ["sender_segment"], 90),
        ["sender_segment"],
        batch_count=F.sum("batches"),
        p90_batch_size=F.min("size_at_percentile"),
    )
    return company_stats.join(batch_stats, "sender_segment").select(
        "sender_segment",
        "company_count",
        "batch_count",
        "p90_batch_size",
        "mean_company_rate",
        "min_company_rate",
        "min_company_gifts",
    )


def segment_rule_audit(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report each company's segment, its input metrics and the condition that determined it."""
    models = Models.open(spark, source, settings)
    return explain_segments(
        models.stg_companies, models.gifts, models.context, models.settings
    )


def explain_segments(
    companies: DataFrame,
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
) -> DataFrame:
    """Return one audit row per company, including companies with no gifts."""
    classified = segmentation.classify_companies(
        gifts, context, settings, gifts_accepted=count_if("was_accepted")
    )
    is_bulk = segmentation.sends_in_bulk(settings.rule.bulk_median)
    is_low_acceptance = segmentation.has_low_acceptance(settings.rule.max_rate_percent)
    decided_by = (
        when(isnull("total_gifts_sent"), "no_gifts")
        .when(~segmentation.has_volume(settings.rule.min_gifts), "low_volume")
        .when(is_bulk & is_low_acceptance, "bulk_and_low_acceptance")
        .when(is_bulk, "bulk")
        .when(is_low_acceptance, "low_acceptance")
        .otherwise("neither")
    )
    return companies.join(classified, "company_id", "left").select(
        "company_id",
        coalesce_zero("total_gifts_sent").alias("gifts_sent"),
        *(
            coalesce_zero(c).alias(c)
            for c in ("gifts_accepted", "matured_sent", "matured_accepted")
        ),
        try_divide("matured_accepted", "matured_sent").alias("matured_rate"),
        "median_gifts_per_batch",
        "sender_segment",
        decided_by.alias("decided_by"),
    )


def segment_threshold_sweep(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report how the mass-outreach segment would change under alternative thresholds."""
    models = Models.open(spark, source, settings)
    return sweep_thresholds(models.gifts, models.context, models.settings)


def sweep_thresholds(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    grid: Mapping[str, Sequence[int]] = THRESHOLD_GRID,
) -> DataFrame:
    """Return one row per threshold combination in ``grid``, scanning the gifts only once."""
    # An all-null placeholder row keeps every combination in the result when there are no companies.
    placeholder = gifts.sparkSession.range(1, numPartitions=1).drop("id")
    companies = _companies_with_gmv(gifts, context, settings).filter(
        "company_id IS NOT NULL"
    )
    scenarios = union_all([companies, placeholder])
    for threshold, values in grid.items():
        scenarios = scenarios.withColumn(
            threshold, explode(lit(list(values)).cast("array<long>"))
        )

    scenario_segment = segmentation.segment_label(
        segmentation.has_volume(col("min_gifts")),
        segmentation.sends_in_bulk(col("bulk_median")),
        segmentation.has_low_acceptance(col("max_rate_percent")),
    )
    would_be_mass = scenario_segment == MASS_OUTREACH
    is_mass = col("sender_segment") == MASS_OUTREACH
    return aggregate(
        scenarios,
        grid,
        mass_companies=count_if(would_be_mass),
        mass_gifts=sum_or_zero("total_gifts_sent", would_be_mass),
        mass_gmv_cents=sum_or_zero("gmv_cents", would_be_mass),
        companies_gained=count_if(would_be_mass & ~is_mass),
        companies_lost=count_if(is_mass & ~would_be_mass),
    )


def batch_size_variance(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report batch size variance per company, to detect bulk sends that the median misses."""
    models = Models.open(spark, source, settings)
    batch_sizes = segmentation.batch_sizes(models.gifts, models.context)
    return describe_batch_sizes(batch_sizes, models.settings.rule.bulk_median)


def describe_batch_sizes(batch_sizes: DataFrame, bulk_threshold: int) -> DataFrame:
    """Return batch size statistics, one row per company."""
    size = col("gifts_in_batch")
    is_constant = (count(size) > 1) & (F.min(size) == F.max(size))
    variance = when(is_constant, 0.0).otherwise(var_samp(size))
    return aggregate(
        batch_sizes.filter("company_id IS NOT NULL"),
        ["company_id"],
        batch_count=count(size),
        mean_size=avg(size),
        max_size=F.max(size),
        size_variance=variance,
        size_cv=sqrt(variance) / avg(size),
        bulk_gift_share=sum_or_zero(size, size >= bulk_threshold) / F.sum(size),
    )


def approx_sender_segment(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    accuracy: int = 1000,
) -> DataFrame:
    """Segment companies by approximate median batch size, which avoids a shuffle and a sort."""
    models = Models.open(spark, source, settings)
    activity = segmentation.batch_activity(
        models.gifts, models.context, models.settings
    )
    company_stats = segmentation.approximate_company_statistics(activity, accuracy)
    return segmentation.build_segment_table(
        segmentation.classify(company_stats, models.settings.rule)
    )


def _companies_with_gmv(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    gmv_cents = sum_or_zero("final_amount_cents", lifecycle.is_booked())
    return segmentation.classify_companies(
        gifts, context, settings, gmv_cents=gmv_cents
    )
