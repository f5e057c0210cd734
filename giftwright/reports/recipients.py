"""Recipient reports: reach, repeat-gift fatigue and recipient overlap between companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import coalesce_zero
from giftwright.functions.times import period_start
from giftwright.operators.components import component_roots
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import sum_by_group, aggregate, explode_variants
from giftwright.operators.joins import lookup
from giftwright.operators.marts import filter_matured_gifts
from giftwright.operators.ordering import with_running_totals_per_entity
from giftwright.operators.segmentation import MASS_OUTREACH
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize, materialize_result
from giftwright.sources.warehouse import Warehouse

REACH_GRAINS = ("month", "quarter", "year")
# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def repeat_recipient_acceptance(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Show whether acceptance declines when recipients get repeat gifts from the same company."""
    models = Models.open(spark, source, settings)
    return materialize_result(
        lambda: compute_repeat_gift_rates(models.gifts, models.context, models.settings)
    )


def compute_repeat_gift_rates(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Compute acceptance rates by segment, gift sequence number and previous gift outcome.

    Gifts are numbered per company and recipient. A shared inbox can receive any number of gifts,
    so numbering for a skewed key is split across tasks.
    """
    outcome = when(col("was_accepted"), "accepted").when(col("was_opened"), "opened")
    matured_gifts = filter_matured_gifts(gifts, settings).withColumns(
        {"recipient": lifecycle.recipient(), "outcome": outcome.otherwise("ignored")}
    )
    # Include batch_id so deduplication can reuse the join's partitioning and avoid a shuffle.
    contacts = (
        context.attach(matured_gifts, "company_id")
        .filter("company_id IS NOT NULL AND recipient IS NOT NULL")
        .select("company_id", "recipient", "sent_at", "gift_id", "outcome", "batch_id")
        .distinct()
        .drop("batch_id")
    )
    numbered = with_running_totals_per_entity(
        contacts,
        ["company_id", "recipient"],
        ["sent_at", "gift_id"],
        {"gift_number": lit(1)},
        previous=["outcome"],
    )
    counts = context.totals(
        numbered.fillna({"previous_outcome": "none"}),
        ["sender_segment", "gift_number", "previous_outcome"],
        gifts_sent=count("*"),
        gifts_accepted=count_if(col("outcome") == "accepted"),
    )
    return counts.withColumn(
        "acceptance_rate", col("gifts_accepted") / col("gifts_sent")
    )


def shared_recipient_groups(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Group companies linked by shared recipients to identify overlapping contact lists."""
    models = Models.open(spark, source, settings)
    return materialize_result(
        lambda: cluster_by_shared_recipients(
            models.gifts, models.context, models.int_sender_segment
        )
    )


def cluster_by_shared_recipients(
    gifts: DataFrame, context: DimensionContext, segments: DataFrame
) -> DataFrame:
    """Assign each company with gifts to a connected component of the shared-recipient graph.

    Each company is linked only to the lowest ``company_id`` that shares the recipient. This yields
    the same components as linking all pairs, with one edge per company-recipient pair.
    """
    contacts = (
        context.attach(
            gifts.withColumn("recipient", lifecycle.recipient()), "company_id"
        )
        .filter("company_id IS NOT NULL AND recipient IS NOT NULL")
        .select("recipient", "company_id")
        .distinct()
    )
    contacts = materialize(contacts)
    recipients = aggregate(
        contacts, ["recipient"], hub=F.min("company_id"), senders=count("*")
    )
    shared_contacts = lookup(
        contacts, recipients.filter("senders > 1"), "recipient", "inner"
    )
    edges = materialize(
        aggregate(shared_contacts, ["company_id", "hub"], shared_recipients=count("*"))
    )
    roots = component_roots(edges.select("company_id", "hub")).toDF(
        "company_id", "root"
    )

    members = materialize(
        segments.filter("company_id IS NOT NULL")
        .join(roots, "company_id", "left")
        .join(
            sum_by_group(edges, ["company_id"], ["shared_recipients"]),
            "company_id",
            "left",
        )
        .select(
            "company_id",
            "sender_segment",
            coalesce("root", "company_id").alias("group_id"),
            coalesce_zero("shared_recipients").alias("shared_recipients"),
        )
    )
    groups = aggregate(
        members,
        ["group_id"],
        group_companies=count("*"),
        group_mass_companies=count_if(col("sender_segment") == MASS_OUTREACH),
    )
    return lookup(members, groups, "group_id").select(
        "company_id", *groups.columns, "shared_recipients"
    )


def approx_active_reach(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Estimate distinct senders and recipients per month, quarter and year from stored sketches."""
    models = Models.open(spark, source, settings)
    sketches = sketch_monthly_reach(models.gifts, models.context)
    return estimate_reach(
        Warehouse(spark, destination).replace("reach_sketches", sketches)
    )


def sketch_monthly_reach(gifts: DataFrame, context: DimensionContext) -> DataFrame:
    """Build HyperLogLog sketches (mergeable, unlike distinct counts) per send month and segment."""
    sent = gifts.filter("sent_at IS NOT NULL").withColumns(
        {
            "sent_month": period_start("sent_at", "month"),
            "recipient": lifecycle.recipient(),
        }
    )
    # Hashing addresses to 64 bits reduces shuffle size and gives effectively the same count.
    hashed = sent.withColumn(
        "recipient", when(isnotnull("recipient"), xxhash64("recipient"))
    )
    return aggregate(
        context.attach(hashed, "sender_user_id", "sender_segment"),
        ["sent_month", "sender_segment"],
        gift_count=count("*"),
        sender_sketch=hll_sketch_agg("sender_user_id", SKETCH_PRECISION),
        recipient_sketch=hll_sketch_agg("recipient", SKETCH_PRECISION),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate reach per grain, period and segment."""
    periods = sketches.select(
        "*",
        explode_variants(
            {"grain": lit(grain), "period_start": period_start("sent_month", grain)}
            for grain in REACH_GRAINS
        ),
    )
    return aggregate(
        periods,
        ["grain", "period_start", "sender_segment"],
        gift_count=F.sum("gift_count"),
        active_senders=hll_sketch_estimate(hll_union_agg("sender_sketch")),
        recipients=hll_sketch_estimate(hll_union_agg("recipient_sketch")),
    )
