"""Sender segmentation: classify companies as mass-outreach or targeted senders.

A few bulk senders account for most of the volume at a much lower acceptance rate, so they dominate
any metric that combines the two segments. Every mart therefore includes the segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, when

from giftwright.functions.arithmetic import rounded_rate
from giftwright.functions.lifecycle import matured_counts
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import sum_by_group, aggregate
from giftwright.settings import SegmentRule, Settings

MASS_OUTREACH = "mass_outreach"
TARGETED = "targeted"
BATCH_KEY = ("company_id", "batch_id")


def batch_sizes(gifts: DataFrame, context: DimensionContext) -> DataFrame:
    """Count the gift rows in each non-empty batch."""
    return context.totals(gifts, BATCH_KEY, gifts_in_batch=count("*"))


def batch_activity(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    extra_keys: Sequence[str] = (),
    **extra_measures: Column,
) -> DataFrame:
    """Compute the segment rule's inputs, batch sizes and matured counts, in one pass over gifts."""
    return context.totals(
        gifts,
        [*BATCH_KEY, *extra_keys],
        gifts_in_batch=count("*"),
        **matured_counts(settings),
        **extra_measures,
    )


def compute_company_statistics(
    activity: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each company's volume, exact lower median batch size and sums of other measures.

    The median comes from a histogram of non-empty batch sizes. A company with n gifts has fewer
    than sqrt(2n) distinct batch sizes, so even the largest company forms a small group.
    """
    group_cols = ["company_id", *extra_keys]
    measures = _other_measures(activity, extra_keys)
    flagged = activity.withColumn("batches", expr("int(gifts_in_batch > 0)"))
    histogram = sum_by_group(
        flagged, [*group_cols, "gifts_in_batch"], ["batches", *measures]
    )
    return aggregate(
        with_size_percentile(histogram, group_cols, 50),
        group_cols,
        total_gifts_sent=expr("sum(gifts_in_batch * batches)"),
        median_gifts_per_batch=F.min("size_at_percentile"),
        **{name: F.sum(name) for name in measures},
    )


def approximate_company_statistics(activity: DataFrame, accuracy: int) -> DataFrame:
    """Approximate :func:`compute_company_statistics` in a single shuffle.

    The median's relative rank error is at most 1 / ``accuracy``.
    """
    return aggregate(
        activity,
        ["company_id"],
        total_gifts_sent=F.sum("gifts_in_batch"),
        median_gifts_per_batch=percentile_approx("gifts_in_batch", 0.5, accuracy),
        **{name: F.sum(name) for name in _other_measures(activity, ())},
    )


def with_size_percentile(
    histogram: DataFrame, group_cols: Sequence[str], percent: int
) -> DataFrame:
    """Mark the batch sizes whose cumulative share of a group's ``batches`` reaches ``percent``.

    The group's percentile is its minimum ``size_at_percentile``.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_batches = F.sum("batches").over(window.orderBy("gifts_in_batch"))
    is_reached = 100 * cumulative_batches >= percent * F.sum("batches").over(window)
    return histogram.withColumn(
        "size_at_percentile", when(is_reached, col("gifts_in_batch"))
    )


def has_volume(min_gifts: Column | int) -> Column:
    """Check whether the company has sent enough gifts for the other criteria to apply."""
    return col("total_gifts_sent") >= min_gifts


def sends_in_bulk(bulk_median: Column | int) -> Column:
    """Check whether the company's median batch size meets the bulk threshold."""
    return col("median_gifts_per_batch") >= bulk_median


def has_low_acceptance(max_rate_percent: Column | float) -> Column:
    """Check whether the unrounded acceptance rate of matured gifts is at most the threshold.

    Evaluates to false if there are no matured gifts.
    """
    sent = col("matured_sent")
    return (sent > 0) & (100 * col("matured_accepted") <= sent * max_rate_percent)


def segment_label(
    high_volume: Column, is_bulk: Column, low_acceptance: Column
) -> Column:
    """Derive the segment from the three conditions. Null counts as false; default is targeted."""
    return when(high_volume & (is_bulk | low_acceptance), MASS_OUTREACH).otherwise(
        TARGETED
    )


def label_from_counts(rule: SegmentRule) -> Column:
    """Derive the segment from additive counts, using ``batches`` and ``bulk_batches``.

    No median is needed: the lower median reaches the bulk threshold if and only if more than half
    of the batches do.
    """
    return segment_label(
        has_volume(rule.min_gifts),
        expr("2 * bulk_batches > batches"),
        has_low_acceptance(rule.max_rate_percent),
    )


def classify(company_stats: DataFrame, rule: SegmentRule) -> DataFrame:
    """Add ``sender_segment`` to company statistics.

    Gifts without a company come from unrelated senders, so their median is set to null.
    """
    label = segment_label(
        has_volume(rule.min_gifts),
        sends_in_bulk(rule.bulk_median),
        has_low_acceptance(rule.max_rate_percent),
    )
    median = expr("CASE WHEN company_id IS NOT NULL THEN median_gifts_per_batch END")
    return company_stats.withColumn("median_gifts_per_batch", median).withColumn(
        "sender_segment", label
    )


def classify_companies(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    extra_keys: Sequence[str] = (),
    **extra_measures: Column,
) -> DataFrame:
    """Compute the statistics and segment of each company with gifts.

    Any ``extra_measures`` are summed in the same pass.
    """
    activity = batch_activity(gifts, context, settings, extra_keys, **extra_measures)
    return classify(compute_company_statistics(activity, extra_keys), settings.rule)


def build_segment_table(
    classified: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Project classified companies onto the published segment table schema."""
    return classified.select(
        "company_id",
        *extra_keys,
        "total_gifts_sent",
        "median_gifts_per_batch",
        rounded_rate("matured_accepted", "matured_sent").alias("acceptance_rate"),
        "sender_segment",
    )


def segment_companies(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Build the segment table, with one row per company that has gifts."""
    return build_segment_table(classify_companies(gifts, context, settings))


def _other_measures(activity: DataFrame, extra_keys: Sequence[str]) -> list[str]:
    return [
        name
        for name in activity.columns
        if name not in (*BATCH_KEY, *extra_keys, "gifts_in_batch")
    ]
