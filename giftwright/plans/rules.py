"""Diagnostic views that show each business rule's inputs alongside its result.

The views reuse the same expressions as the models, so they can be used to explain the result for
an individual gift, company or sender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, try_divide

from giftwright.functions import lifecycle
from giftwright.operators import marts, segmentation, sender_value
from giftwright.operators.grouping import aggregate
from giftwright.plans.models import Models
from giftwright.settings import Settings


def lifecycle_flags(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Flag which of the five lifecycle stages each gift row has reached."""
    gifts = Models.open(spark, source, settings).stg_gifts
    return gifts.select("gift_id", *lifecycle.stage_flags())


def days_to_accept(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the number of whole days from send to acceptance for each gift row."""
    gifts = Models.open(spark, source, settings).stg_gifts
    return gifts.select("gift_id", "sent_at", "accepted_at", "days_to_accept")


def anomaly_flag(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Flag gift rows that were accepted without first being opened."""
    gifts = Models.open(spark, source, settings).stg_gifts
    return gifts.select("gift_id", "opened_at", "accepted_at", "has_lifecycle_anomaly")


def censoring_flag(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Flag the stages of each gift row that were still pending at the snapshot time."""
    models = Models.open(spark, source, settings)
    pending_flags = (
        lifecycle.is_pending(stage, models.settings).alias(f"{stage}_is_pending")
        for stage in lifecycle.CENSORABLE_STAGES
    )
    return models.stg_gifts.select("gift_id", *pending_flags, "is_lifecycle_censored")


def scheduled_flag(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Flag whether each batch was scheduled or sent immediately."""
    batches = Models.open(spark, source, settings).stg_gift_batches
    return batches.select(
        "batch_id",
        "scheduled_send_at",
        lifecycle.was_scheduled().alias("was_scheduled"),
    )


def matured_gifts(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the gift rows that count toward acceptance rates."""
    models = Models.open(spark, source, settings)
    matured = marts.filter_matured_gifts(models.gifts, models.settings)
    return matured.select("gift_id", "batch_id", "sent_date", "was_accepted")


def batch_sizes(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return each batch's gift row count and owner."""
    models = Models.open(spark, source, settings)
    return segmentation.batch_sizes(models.gifts, models.context)


def median_batch_size(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return each company's lower median batch size, weighting all batches equally."""
    sizes = batch_sizes(spark, source, settings).filter("company_id IS NOT NULL")
    return segmentation.compute_company_statistics(sizes).select(
        "company_id", "median_gifts_per_batch"
    )


def company_acceptance(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return each company's total and matured gift counts and unrounded matured acceptance rate."""
    models = Models.open(spark, source, settings)
    count_exprs = marts.acceptance_counts() | lifecycle.matured_counts(models.settings)
    companies = models.context.totals(models.gifts, ["company_id"], **count_exprs)
    return companies.withColumn(
        "matured_rate", try_divide("matured_accepted", "matured_sent")
    )


def classify_segment(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the three segmentation flags and the resulting segment for each company with gifts."""
    models = Models.open(spark, source, settings)
    rule = models.settings.rule
    companies = segmentation.classify_companies(
        models.gifts, models.context, models.settings
    )
    return companies.filter("company_id IS NOT NULL").select(
        "company_id",
        segmentation.has_volume(rule.min_gifts).alias("has_volume"),
        segmentation.sends_in_bulk(rule.bulk_median).alias("sends_in_bulk"),
        segmentation.has_low_acceptance(rule.max_rate_percent).alias(
            "has_low_acceptance"
        ),
        "sender_segment",
    )


def sender_first_activity(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return each sender's first batch creation time and batch count."""
    return Models.open(spark, source, settings).first_activity


def sender_lifetime(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return each sender's company, gift counts, accepted cents and first and last send times."""
    models = Models.open(spark, source, settings)
    return models.context.totals(
        models.context.attach(models.gifts, "sender_user_id"),
        ["sender_user_id", "company_id", "plan_type", "industry"],
        **sender_value.lifetime_measures(),
    )


def sender_window_gmv(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Sum accepted cents per sender for gifts sent in the early value window, even if still open."""
    models = Models.open(spark, source, settings)
    window_days = models.settings.value_window_days
    gifts = models.context.attach(models.gifts, "sender_user_id", "first_active_at")
    return aggregate(
        gifts.filter(sender_value.sent_within(window_days)),
        ["sender_user_id", "first_active_at"],
        gifts_in_window=count("*"),
        window_cents=sender_value.early_value(window_days),
    )


def sender_window_gate(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Flag whether each sender's early value window is complete, and return its GMV if so."""
    models = Models.open(spark, source, settings)
    is_complete = sender_value.window_is_complete(models.settings).eqNullSafe(True)
    return models.fct_sender_ltv.select(
        "sender_user_id",
        "first_active_at",
        is_complete.alias("window_is_complete"),
        "gmv_first_180d_usd",
    )


def sender_tenure(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the number of whole days between each sender's first and last gift."""
    return sender_lifetime(spark, source, settings).select(
        "sender_user_id",
        "first_sent_at",
        "last_sent_at",
        sender_value.tenure_days().alias("sender_tenure_days"),
    )
