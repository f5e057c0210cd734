"""Infer the causes of open-to-accept drop-off from lifecycle timing.

The exports contain no events between opening and accepting, so causes can only be inferred. Each
candidate cause is represented by boolean signals. Gifts with a signal are compared with gifts
without it, stratified by the other signals. Higher drop-off alone is not sufficient evidence; the
timing must also be consistent with the cause:

* Friction and address entry also increase the time to accept for recipients who do convert.
* Lost interest appears as a late open followed by faster decay in acceptance probability: fewer of
  the recipients who do not accept promptly accept later.

The results are associations to investigate and do not establish causation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    rint,
    struct,
    try_divide,
    var_pop,
    when,
)

from giftwright.functions.arithmetic import coalesce_zero, sum_or_zero
from giftwright.functions.lifecycle import is_pending
from giftwright.functions.times import days_between, seconds_between
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import (
    aggregate,
    fill_gaps,
    explode_variants,
    union_all,
)
from giftwright.operators.marts import filter_matured_gifts
from giftwright.operators.segmentation import TARGETED
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize

# Signal name -> (candidate cause, SQL predicate selecting the gifts with that signal).
SIGNALS = {
    "foreign_address": ("address_entry", "is_international"),
    "needs_customizing": ("friction", "is_swag"),
    "needs_choosing": ("friction", "gift_type IN ('gift_of_choice', 'collection')"),
    "opened_after_two_days": (
        "lost_interest",
        "opened_at >= sent_at + INTERVAL 48 HOURS",
    ),
}
UNEXPLAINED = "unexplained"
# A difference is significant when it exceeds this many standard errors.
Z_SCORE_THRESHOLD = 2.0
# An acceptance within this many hours of opening counts as prompt.
PROMPT_HOURS = 24
# Lower bounds, in days, of the send-to-open delay buckets.
OPEN_DELAYS = (0, 1, 3, 7)

_OUTCOMES = ("dropoff", "hours", "fading")


def open_to_accept_decay(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report how acceptance probability decays after opening, by send-to-open delay."""
    models = Models.open(spark, source, settings)
    return compute_post_open_acceptance(models.gifts, models.context, models.settings)


def compute_post_open_acceptance(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Compute acceptance rates per segment, open delay bucket and day since opening.

    Only matured gifts with exact timestamps are included. Of the gifts not accepted before a given
    day, ``daily_rate`` is the share accepted that day and ``eventual_rate`` the share ever accepted.
    """
    timed_gifts = filter_matured_gifts(gifts, settings).filter(
        expr("opened_at >= sent_at")
        & ~(is_pending("opened", settings) | is_pending("accepted", settings))
    )
    delay = days_between("sent_at", "opened_at")
    delay_columns = {
        "open_delay_days": greatest(*(when(delay >= n, n) for n in OPEN_DELAYS)).cast(
            "long"
        ),
        "days_since_open": coalesce_zero(days_between("opened_at", "accepted_at")),
    }
    group_keys = ["sender_segment", "open_delay_days"]
    was_accepted = col("was_accepted")
    counts = {
        "acceptances": count_if(was_accepted),
        "abandoned": count_if(~was_accepted),
    }
    daily_counts = context.totals(
        timed_gifts.withColumns(delay_columns),
        [*group_keys, "days_since_open"],
        **counts,
    )

    group_window = Window.partitionBy(*group_keys)
    bounds = (lit(0), F.max("days_since_open").over(group_window))
    remaining_acceptances = F.sum("acceptances").over(
        group_window.orderBy(desc("days_since_open"))
    )
    gifts_waiting = remaining_acceptances + F.sum("abandoned").over(group_window)
    return fill_gaps(
        daily_counts, group_keys, "days_since_open", bounds, list(counts)
    ).select(
        *group_keys,
        "days_since_open",
        gifts_waiting.alias("gifts_waiting"),
        "acceptances",
        (col("acceptances") / gifts_waiting).alias("daily_rate"),
        (remaining_acceptances / gifts_waiting).alias("eventual_rate"),
    )


def open_dropoff_causes(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Attribute open-to-accept drop-off to friction, address entry and lost interest."""
    models = Models.open(spark, source, settings)
    cells = materialize(count_by_signals(models.gifts, models.context, models.settings))
    return attribute_dropoff(cells, materialize(estimate_signal_effects(cells)))


def count_by_signals(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Aggregate outcomes of matured, opened, targeted gifts into one cell per signal combination."""
    opened = filter_matured_gifts(gifts, settings).filter(
        col("was_opened") & ~is_pending("opened", settings)
    )
    enriched = context.attach(
        opened, "sender_segment", "gift_type", "is_international", "is_swag"
    )
    flags = {
        name: expr(f"({predicate}) IS TRUE") for name, (_, predicate) in SIGNALS.items()
    }
    seconds = when(
        ~is_pending("accepted", settings), seconds_between("opened_at", "accepted_at")
    )
    is_dropped = ~col("was_accepted")
    hours = seconds / 3600
    return aggregate(
        enriched.filter(col("sender_segment") == TARGETED).withColumns(flags),
        SIGNALS,
        dropped=count_if(is_dropped),
        dropoff=_sample_statistics(is_dropped.cast("double")),
        hours=_sample_statistics(hours),
        fading=_sample_statistics(
            when(is_dropped, 1.0).when(hours > PROMPT_HOURS, 0.0)
        ),
    )


def estimate_signal_effects(cells: DataFrame) -> DataFrame:
    """Return one row per signal with its effects relative to comparable gifts without it.

    The effects are differences in drop-off rate (``extra_dropoff_share``), time to accept
    (``extra_hours_to_accept``) and drop-off rate among gifts not accepted promptly
    (``extra_fading_share``). ``evidence`` is ``dropoff_and_timing`` when both the drop-off rate and
    the timing metric for the signal's cause are significantly higher.
    """
    signal_effects = aggregate(
        _build_strata(cells),
        ["cause", "signal"],
        gifts_opened=sum_or_zero("dropoff_with.n"),
        gifts_dropped=rint(
            sum_or_zero(expr("dropoff_with.n * dropoff_with.mean"))
        ).cast("long"),
        **{
            name: value
            for outcome in _OUTCOMES
            for name, value in _stratified_mean_difference(outcome).items()
        },
    )
    has_higher_dropoff, is_slower, has_faster_decay = (
        col(f"{outcome}_gap") > Z_SCORE_THRESHOLD * col(f"{outcome}_error")
        for outcome in _OUTCOMES
    )
    has_timing_evidence = when(
        col("cause") == "lost_interest", has_faster_decay
    ).otherwise(is_slower)
    return signal_effects.select(
        "cause",
        "signal",
        "gifts_opened",
        "gifts_dropped",
        col("dropoff_gap").alias("extra_dropoff_share"),
        col("hours_gap").alias("extra_hours_to_accept"),
        col("fading_gap").alias("extra_fading_share"),
        when(has_higher_dropoff & has_timing_evidence, "dropoff_and_timing")
        .when(has_higher_dropoff, "dropoff_only")
        .when(has_timing_evidence, "timing_only")
        .otherwise("none")
        .alias("evidence"),
    )


def attribute_dropoff(cells: DataFrame, signal_effects: DataFrame) -> DataFrame:
    """Add each signal's ``dropoff_share`` of all abandoned gifts, plus an unexplained residual row.

    The shares sum to 1; ``cause_share`` is their sum per cause. Attribution in each cell is capped
    at its excess drop-off over the baseline (gifts with no supported signal) and split among its
    supported signals in proportion to their effects.
    """
    effect = expr("if(evidence = 'dropoff_and_timing', extra_dropoff_share, 0)")
    cell_signals = cells.select(
        array(*SIGNALS).alias("cell"),
        col("dropoff.n").alias("opened"),
        "dropped",
        explode_variants(
            {"signal": lit(name), "has_signal": col(name)} for name in SIGNALS
        ),
    )
    contributions = (
        cell_signals.join(signal_effects, "signal")
        .withColumn("claim", expr("int(has_signal) * opened") * effect)
        .withColumn("claimed", F.sum("claim").over(Window.partitionBy("cell")))
    )
    signal_window = Window.partitionBy("signal")
    baseline_rate = try_divide(
        *(
            F.sum(expr(f"if(claimed = 0, {name}, 0)")).over(signal_window)
            for name in ("dropped", "opened")
        )
    )
    excess = greatest(col("dropped") - col("opened") * baseline_rate, lit(0))
    attributed_dropoff = least(excess, "claimed") * try_divide("claim", "claimed")
    shares = aggregate(
        contributions.withColumn("granted", attributed_dropoff),
        signal_effects.columns,
        dropoff_share=coalesce_zero(try_divide(F.sum("granted"), F.sum("dropped"))),
    )
    residual = aggregate(
        shares, [], cause=lit(UNEXPLAINED), dropoff_share=1 - F.sum("dropoff_share")
    )
    return union_all([shares, residual.dropna()]).withColumn(
        "cause_share", F.sum("dropoff_share").over(Window.partitionBy("cause"))
    )


def _build_strata(cells: DataFrame) -> DataFrame:
    """Pair the outcomes with and without each signal, stratified by the other signals."""
    cell_signals = cells.select(
        *_OUTCOMES,
        explode_variants(
            {
                "cause": lit(cause),
                "signal": lit(name),
                "has_signal": col(name),
                "others": array(*(other for other in SIGNALS if other != name)),
            }
            for name, (cause, _) in SIGNALS.items()
        ),
    )
    return aggregate(
        cell_signals,
        ["cause", "signal", "others"],
        **{
            f"{outcome}_{suffix}": expr(
                f"any_value({outcome}) FILTER (WHERE {predicate})"
            )
            for outcome in _OUTCOMES
            for suffix, predicate in (
                ("with", "has_signal"),
                ("without", "NOT has_signal"),
            )
        },
    )


def _sample_statistics(value: Column) -> Column:
    return struct(
        count(value).alias("n"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    )


def _stratified_mean_difference(outcome: str) -> dict[str, Column]:
    """Return the Mantel-Haenszel mean difference and its standard error under the null hypothesis."""
    exposed = f"{outcome}_with"
    control = f"{outcome}_without"
    size = f"({exposed}.n + {control}.n)"
    mean_diff = f"({exposed}.mean - {control}.mean)"
    weight = f"try_divide(double({exposed}.n) * {control}.n, {size})"
    sum_squares = f"{exposed}.n * {exposed}.variance + {control}.n * {control}.variance + {weight} * pow({mean_diff}, 2)"
    variance = f"sum({weight} * try_divide({sum_squares}, {size} - 1))"
    return {
        f"{outcome}_gap": expr(
            f"try_divide(sum({weight} * {mean_diff}), sum({weight}))"
        ),
        f"{outcome}_error": expr(f"try_divide(sqrt({variance}), sum({weight}))"),
    }
