"""Reports on how the update feed modifies gifts, to explain changes in published metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import coalesce_zero, sum_or_zero
from giftwright.functions.times import days_between
from giftwright.operators.grouping import aggregate, explode_variants, union_all
from giftwright.operators.ordering import with_running_totals_per_entity
from giftwright.operators.versions import get_latest_versions, deduplicate_snapshot
from giftwright.plans.models import Models
from giftwright.settings import Settings

# Maps each update effect to a SQL predicate on the gift's old and new state. The first match wins.
EFFECTS = {
    "new_gift": "old IS NULL",
    "acceptance_withdrawn": "old.was_accepted AND NOT new.was_accepted",
    "acceptance_added": "new.was_accepted AND NOT old.was_accepted",
    "batch_changed": "new.batch_id IS DISTINCT FROM old.batch_id",
    "charge_changed": "new.final_amount_cents IS DISTINCT FROM old.final_amount_cents",
    "censoring_resolved": "old.is_lifecycle_censored AND NOT new.is_lifecycle_censored",
    "times_changed": "new.times IS DISTINCT FROM old.times",
    "details_changed": "new IS DISTINCT FROM old",
    "no_change": "true",
}


def update_effects(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report daily update counts and GMV deltas by type of change."""
    models = Models.open(spark, source, settings)
    return classify_updates(models.stg_gifts, models.updates)


def classify_updates(gifts: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each update with the previous version and aggregate by export date and effect.

    The deltas sum to current GMV minus snapshot GMV, counting each gift once. A gift can have any
    number of updates; very long update histories are sorted across multiple tasks.
    """
    state = struct(
        "batch_id",
        "product_id",
        "recipient_email",
        "final_amount_cents",
        "was_swapped",
        "was_accepted",
        "is_lifecycle_censored",
        array(*(f"{stage}_at" for stage in lifecycle.STAGES)).alias("times"),
        _booked_cents().alias("booked_cents"),
    ).alias("new")
    update_states = updates.dropDuplicates(["update_id"]).select(
        "gift_id", "update_id", to_date("exported_at").alias("export_date"), state
    )
    updated_ids = updates.select("gift_id").distinct()
    initial_states = (
        deduplicate_snapshot(gifts)
        .join(updated_ids, "gift_id", "left_semi")
        .select("gift_id", state)
    )
    history = union_all([update_states, initial_states])
    with_previous = with_running_totals_per_entity(
        history, ["gift_id"], ["update_id"], previous=["new"]
    )
    changes = with_previous.withColumnRenamed("previous_new", "old").filter(
        "update_id IS NOT NULL"
    )
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{effect}'" for effect, predicate in EFFECTS.items()
    )
    return aggregate(
        changes.withColumn("effect", expr(f"CASE {when_clauses} END")),
        ["export_date", "effect"],
        update_count=count("*"),
        gmv_delta_cents=expr("sum(new.booked_cents - coalesce(old.booked_cents, 0))"),
    )


def pending_stage_outcomes(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Use the update feed to check whether stages pending at snapshot time were later reached."""
    models = Models.open(spark, source, settings)
    return track_pending_outcomes(models.lifecycles, models.updates, models.settings)


def track_pending_outcomes(
    gifts: DataFrame, updates: DataFrame, settings: Settings
) -> DataFrame:
    """Return distinct gift counts, snapshot GMV and current GMV per pending stage and outcome.

    The marts keep censored gifts on the assumption that only their timing is unknown. This holds
    when the outcome is ``dated``, rather than ``not_reached``, ``still_pending`` or ``no_update``.
    """
    stages = lifecycle.CENSORABLE_STAGES
    censored_gifts = gifts.filter("is_lifecycle_censored").select(
        "gift_id",
        _booked_cents().alias("cents_then"),
        *(
            lifecycle.is_pending(stage, settings).alias(f"{stage}_was_pending")
            for stage in stages
        ),
    )
    stage_updates = updates.withColumn("cents_now", _booked_cents()).select(
        "gift_id", "update_id", "cents_now", *(f"{stage}_at" for stage in stages)
    )

    def build_outcome_columns(stage: str) -> dict[str, Column]:
        outcome = (
            when(isnull("update_id"), "no_update")
            .when(lifecycle.is_pending(stage, settings), "still_pending")
            .when(isnull(f"{stage}_at"), "not_reached")
            .otherwise("dated")
        )
        return {
            "stage": when(col(f"{stage}_was_pending"), stage),
            "outcome": outcome,
            "days_after": days_between(lit(settings.snapshot_at), f"{stage}_at"),
        }

    joined = censored_gifts.dropDuplicates(["gift_id"]).join(
        get_latest_versions(stage_updates), "gift_id", "left"
    )
    return aggregate(
        joined.select("*", explode_variants(map(build_outcome_columns, stages))).filter(
            "stage IS NOT NULL"
        ),
        ["stage", "outcome"],
        gift_count=count("*"),
        snapshot_gmv_cents=sum_or_zero("cents_then"),
        current_gmv_cents=sum_or_zero(coalesce("cents_now", "cents_then")),
        mean_days_after_snapshot=expr(
            "avg(days_after) FILTER (WHERE outcome = 'dated')"
        ),
    )


def _booked_cents() -> Column:
    return coalesce_zero(when(lifecycle.is_booked(), col("final_amount_cents")))
