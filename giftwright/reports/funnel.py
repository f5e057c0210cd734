"""Gift lifecycle funnel reports: stage counts, drop-off and step durations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    to_date,
    try_divide,
    when,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import sum_or_zero
from giftwright.functions.times import seconds_between
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import (
    sum_by_group,
    aggregate,
    fill_gaps,
    explode_variants,
    union_all,
)
from giftwright.operators.marts import filter_matured_gifts
from giftwright.operators.ordering import exact_percentile, rank_values
from giftwright.plans.models import Models
from giftwright.settings import Settings

WAIT_PERCENTILES = (50, 90, 99)
DROPOFF_DIMENSIONS = ("sender_segment", "gift_type", "is_international", "category")


def lifecycle_funnel(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report how many gifts reach each stage and the open-to-accept drop-off rate."""
    models = Models.open(spark, source, settings)
    return count_stages(models.gifts, models.context)


def count_stages(gifts: DataFrame, context: DimensionContext) -> DataFrame:
    """Return stage counts per segment, plus a grand total row flagged with ``is_total``."""
    counts = {
        "gift_count": count("*"),
        **{stage: count(f"{stage}_at") for stage in lifecycle.STAGES},
        "dropped": expr("count_if(was_opened AND NOT was_accepted)"),
    }
    segments = context.totals(gifts, ["sender_segment"], **counts)
    overall = aggregate(
        segments, [], is_total=lit(True), **{c: sum_or_zero(c) for c in counts}
    )
    return union_all([segments.withColumn("is_total", lit(False)), overall]).selectExpr(
        "is_total",
        "sender_segment",
        "gift_count",
        *lifecycle.STAGES,
        *(
            f"try_divide({stage}, gift_count) AS {stage}_share"
            for stage in lifecycle.STAGES[1:]
        ),
        "try_divide(dropped, opened) AS open_dropoff_share",
    )


def days_to_accept_cdf(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report the share of acceptances within 1, 3, 7 and 14 days, to size the maturity window."""
    return compute_cumulative_acceptance(
        Models.open(spark, source, settings).lifecycles
    )


def compute_cumulative_acceptance(
    gifts: DataFrame, days: Sequence[int] = (1, 3, 7, 14)
) -> DataFrame:
    """Return the cumulative share of acceptances, with one row per threshold in ``days``."""
    counts = gifts.agg(
        explode_variants(
            {
                "within_days": lit(threshold).cast("long"),
                "gifts_accepted": count("days_to_accept"),
                "gifts_within": count_if(col("days_to_accept") <= threshold),
            }
            for threshold in days
        )
    )
    return counts.withColumn(
        "share_within", try_divide("gifts_within", "gifts_accepted")
    )


def in_flight_gifts(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report the current stage of gifts that are too recent for the acceptance mart."""
    models = Models.open(spark, source, settings)
    return count_in_flight(models.gifts, models.context, models.settings)


def count_in_flight(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Count recent gifts by send date, segment and furthest stage reached."""
    recent = gifts.filter(
        lifecycle.has_valid_lifecycle() & lifecycle.is_recent(settings)
    ).withColumns(
        {"sent_date": to_date("sent_at"), "furthest_stage": lifecycle.furthest_stage()}
    )
    return context.totals(
        recent,
        ["sent_date", "sender_segment", "furthest_stage"],
        gift_count=count("*"),
        censored_count=count_if("is_lifecycle_censored"),
        accepted_cents=sum_or_zero("final_amount_cents", col("was_accepted")),
    )


def funnel_stage_durations(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report the conversion rate and exact duration percentiles of each funnel step, per segment."""
    models = Models.open(spark, source, settings)
    return measure_step_durations(models.gifts, models.context, models.settings)


def measure_step_durations(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Compute conversion and duration percentiles per segment and funnel step.

    Steps with pending or out-of-order timestamps count as completed but have no duration.
    """

    def build_step_columns(from_stage: str, to_stage: str) -> dict[str, Column]:
        start = col(f"{from_stage}_at")
        end = col(f"{to_stage}_at")
        is_pending = lifecycle.is_pending(from_stage, settings) | lifecycle.is_pending(
            to_stage, settings
        )
        return {
            "step": when(start.isNotNull(), f"{from_stage}_to_{to_stage}"),
            "is_completed": end.isNotNull(),
            "wait": when((start <= end) & ~is_pending, seconds_between(start, end)),
        }

    group_keys = ["sender_segment", "step"]
    steps = context.attach(
        filter_matured_gifts(gifts, settings), "sender_segment"
    ).select(
        "sender_segment",
        explode_variants(
            build_step_columns(*stages) for stages in lifecycle.STAGE_TRANSITIONS
        ),
    )
    histogram = aggregate(
        steps.filter("step IS NOT NULL"),
        [*group_keys, "wait"],
        entered=count("*"),
        completed=count_if("is_completed"),
    )
    return aggregate(
        rank_values(histogram, group_keys, "wait", "entered"),
        group_keys,
        entered=F.sum("entered"),
        completed=F.sum("completed"),
        conversion=F.sum("completed") / F.sum("entered"),
        timed=sum_or_zero("entered", isnotnull("wait")),
        **{
            f"p{pct}_seconds": exact_percentile("wait", pct) for pct in WAIT_PERCENTILES
        },
    )


def open_dropoff_cube(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Break down open-to-accept drop-off by segment, gift type, destination and category."""
    models = Models.open(spark, source, settings)
    return cube_dropoff(models.gifts, models.context, models.settings)


def cube_dropoff(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Compute the drop-off cube. ``rolled_up`` is a bitmask of the dimensions aggregated away.

    Gifts are pre-aggregated to the finest grain to avoid expanding each into sixteen grouping sets.
    """
    opened = context.attach(
        filter_matured_gifts(gifts, settings).filter("was_opened"), "category"
    )
    base_totals = context.totals(
        opened,
        DROPOFF_DIMENSIONS,
        opened=count("*"),
        dropped=count_if(~col("was_accepted")),
    )
    cube = base_totals.cube(*DROPOFF_DIMENSIONS).agg(
        grouping_id().alias("rolled_up"),
        F.sum("opened").alias("gifts_opened"),
        F.sum("dropped").alias("gifts_dropped"),
    )
    return cube.selectExpr(
        "rolled_up",
        *DROPOFF_DIMENSIONS,
        "gifts_opened",
        "gifts_dropped",
        "gifts_dropped / gifts_opened AS dropoff_share",
    )


def fulfilment_backlog_daily(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Count the accepted gifts still awaiting shipment or in transit at the end of each day."""
    models = Models.open(spark, source, settings)
    return track_backlog(models.lifecycles, models.settings)


def track_backlog(gifts: DataFrame, settings: Settings) -> DataFrame:
    """Compute the daily backlog as a running sum of the gifts entering and leaving each state.

    Using deltas avoids exploding gifts by days open and limits the window to one row per day.
    """
    stage_dates = {
        stage: when(~lifecycle.is_pending(stage, settings), to_date(f"{stage}_at"))
        for stage in ("accepted", "shipped", "delivered")
    }
    stage_date_totals = aggregate(
        gifts.filter(lifecycle.has_valid_lifecycle())
        .withColumns(stage_dates)
        .filter("accepted IS NOT NULL"),
        stage_dates,
        gifts=count("*"),
        cents=sum_or_zero("final_amount_cents"),
    )

    def build_delta(
        *stages: str, open_sign: int = 0, transit_sign: int = 0
    ) -> dict[str, Column]:
        """Build a backlog delta dated when acceptance and all of ``stages`` have occurred."""
        effective_date = col("accepted")
        for stage in stages:
            effective_date = when(
                effective_date.isNotNull() & isnotnull(stage),
                greatest(effective_date, stage),
            )
        return {
            "backlog_date": effective_date,
            "open_gifts": open_sign * col("gifts"),
            "in_transit": transit_sign * col("gifts"),
            "open_cents": open_sign * col("cents"),
        }

    deltas = stage_date_totals.select(
        explode_variants(
            [
                build_delta(open_sign=1),
                build_delta("delivered", open_sign=-1),
                build_delta("shipped", transit_sign=1),
                build_delta("shipped", "delivered", transit_sign=-1),
            ]
        )
    )
    measures = ["open_gifts", "in_transit", "open_cents"]
    bounds = (col("backlog_date"), lit(settings.as_of))
    daily = fill_gaps(
        sum_by_group(deltas, ["backlog_date"], measures),
        [],
        "backlog_date",
        bounds,
        measures,
    )
    running_window = Window.orderBy("backlog_date")
    return daily.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    ).selectExpr(
        "backlog_date",
        "open_gifts - in_transit AS awaiting_shipment",
        "in_transit",
        "open_cents",
    )
