"""Point-in-time backfill of the key metrics, as a refresh would have reported them on past dates.

The marts are not rebuilt for each date. A gift affects the metrics on at most four days, so a
single pass assigns each delta to the first as-of date on or after it, then computes running totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from giftwright.functions import lifecycle
from giftwright.functions.arithmetic import sum_or_zero
from giftwright.operators import segmentation
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import (
    sum_by_group,
    aggregate,
    fill_gaps,
    explode_variants,
)
from giftwright.operators.joins import lookup
from giftwright.operators.sender_value import sent_within
from giftwright.plans.models import Models
from giftwright.reports.history import HISTORY_START
from giftwright.settings import SegmentRule, Settings
from giftwright.sources.scratch import materialize, scratch_scope
from giftwright.sources.warehouse import Warehouse

BACKFILL_TABLE = "metrics_backfill"

_SENDER_COLUMNS = ["sender_user_id", "company_id", "first_active_at"]
# Measure deltas for each gift lifecycle event. An anomaly is only detectable on acceptance, so the
# gift counts as matured until then. An unparseable amount changes its value from 0 to unknown.
_EVENT_MEASURES = {
    "sent": {"total_gifts_sent": "gifts", "early_gifts_valued": "early_gifts"},
    "matured": {"matured_sent": "gifts"},
    "accepted": {
        "gmv_cents": "booked_cents",
        "ltv_cents": "cents",
        "early_cents": "early_cents",
        "early_gifts_valued": "-early_unpriced",
    },
    "matured_and_accepted": {
        "matured_sent": "booked - gifts",
        "matured_accepted": "booked",
    },
}
_MEASURES = list(
    dict.fromkeys(
        name for delta_exprs in _EVENT_MEASURES.values() for name in delta_exprs
    )
)


def metrics_backfill(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings | None = None,
    as_of_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill GMV, acceptance and sender value per segment as of each past month end.

    Pass ``as_of_dates`` to use other dates. Only rows for the backfilled dates are overwritten.
    """
    models = Models.open(spark, source, settings)
    warehouse = Warehouse(spark, destination)
    backfill_dates = sorted(
        set(as_of_dates or month_ends(HISTORY_START, models.settings.as_of))
    )
    if not backfill_dates:
        raise ValueError(
            f"No month has ended between {HISTORY_START} and the as-of date"
        )
    with scratch_scope(), warehouse.transaction() as transaction:
        metrics = compute_historical_metrics(
            models.gifts, models.context, models.settings, backfill_dates
        )
        if BACKFILL_TABLE in transaction:
            unchanged_metrics = transaction.read(BACKFILL_TABLE).filter(
                ~col("as_of_date").isin(backfill_dates)
            )
            metrics = metrics.unionByName(unchanged_metrics)
        return transaction.replace(BACKFILL_TABLE, metrics)


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return the month-end dates between ``start_date`` and ``end_date``, inclusive."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if (day + timedelta(1)).day == 1]


def compute_historical_metrics(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Compute metrics for each as-of date and segment with at least one sender by that date.

    ``as_of_dates`` must be sorted in ascending order.
    """
    deltas = _compute_batch_deltas(gifts, context, settings, as_of_dates)
    sender_totals = materialize(
        _compute_sender_running_totals(deltas, settings.rule, len(as_of_dates))
    ).withColumns(
        {
            "company_then": struct("company_id", "turn"),
            "as_of_date": lit(as_of_dates)[col("turn")],
        }
    )
    segment_measures = [
        "total_gifts_sent",
        "batches",
        "bulk_batches",
        "matured_sent",
        "matured_accepted",
    ]
    company_totals = sum_by_group(
        sender_totals.filter("company_id IS NOT NULL"),
        ["company_then"],
        segment_measures,
    )
    segment = segmentation.label_from_counts(settings.rule).alias("sender_segment")
    has_early_value = (col("early_gifts_valued") > 0) & (
        datediff("as_of_date", "first_active_at") >= settings.value_window_days
    )
    return aggregate(
        lookup(
            sender_totals,
            company_totals.select("company_then", segment),
            "company_then",
        ),
        ["as_of_date", "sender_segment"],
        **{
            name: F.sum(name)
            for name in ("gmv_cents", "matured_sent", "matured_accepted")
        },
        acceptance_rate=try_divide(F.sum("matured_accepted"), F.sum("matured_sent")),
        sender_count=count("*"),
        senders_with_180d=count_if(has_early_value),
        ltv_cents=F.sum("ltv_cents"),
        first_180d_cents=sum_or_zero("early_cents", has_early_value),
    )


def _compute_batch_deltas(
    gifts: DataFrame,
    context: DimensionContext,
    settings: Settings,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Compute measure deltas per batch and ``turn`` (an index into ``as_of_dates``)."""

    def to_as_of_index(date_col: str) -> Column:
        when_clauses = (
            f"WHEN {date_col} <= DATE '{as_of}' THEN {index}"
            for index, as_of in enumerate(as_of_dates)
        )
        return expr(f"CASE {' '.join(when_clauses)} END")

    sent_date = to_date("sent_at")
    matured_date = date_add("sent_at", settings.maturity_days)
    accepted_date, matured_and_accepted_date = (
        when(col("was_accepted"), greatest(event_date, to_date("accepted_at")))
        for event_date in (sent_date, matured_date)
    )
    gifts_with_dates = context.attach(
        gifts.filter("sent_at IS NOT NULL"), *_SENDER_COLUMNS
    ).withColumns(
        dict(
            zip(
                _EVENT_MEASURES,
                (sent_date, matured_date, accepted_date, matured_and_accepted_date),
            )
        )
    )
    in_early_window = sent_within(settings.value_window_days)
    gift_totals = aggregate(
        gifts_with_dates.withColumns(
            {event: to_as_of_index(event) for event in _EVENT_MEASURES}
        ),
        [*_SENDER_COLUMNS, "batch_id", *_EVENT_MEASURES],
        gifts=count("*"),
        booked=count_if(lifecycle.is_booked()),
        cents=sum_or_zero("final_amount_cents"),
        booked_cents=sum_or_zero("final_amount_cents", lifecycle.is_booked()),
        early_gifts=count_if(in_early_window),
        early_cents=sum_or_zero("final_amount_cents", in_early_window),
        early_unpriced=count_if(in_early_window & isnull("final_amount_cents")),
    )
    events = explode_variants(
        {
            "turn": col(event),
            **{name: expr(delta_exprs.get(name, "0L")) for name in _MEASURES},
        }
        for event, delta_exprs in _EVENT_MEASURES.items()
    )
    event_deltas = gift_totals.select(*_SENDER_COLUMNS, "batch_id", events).filter(
        "turn IS NOT NULL"
    )
    return sum_by_group(event_deltas, [*_SENDER_COLUMNS, "batch_id", "turn"], _MEASURES)


def _compute_sender_running_totals(
    deltas: DataFrame, rule: SegmentRule, num_dates: int
) -> DataFrame:
    """Compute each sender's running totals for every as-of date from their first delta onward.

    Each window partition holds at most one row per as-of date.
    """
    batch_size = F.sum("total_gifts_sent").over(
        Window.partitionBy("batch_id").orderBy("turn")
    )
    threshold_crossings = {
        name: (
            (batch_size - col("total_gifts_sent") < min_size) & (batch_size >= min_size)
        ).cast("long")
        for name, min_size in (
            ("batches", 1),
            ("bulk_batches", max(rule.bulk_median, 1)),
        )
    }
    measures = [*_MEASURES, *threshold_crossings]
    sender_deltas = sum_by_group(
        deltas.withColumns(threshold_crossings), [*_SENDER_COLUMNS, "turn"], measures
    )
    dense_deltas = fill_gaps(
        sender_deltas,
        _SENDER_COLUMNS,
        "turn",
        (col("turn"), lit(num_dates - 1)),
        measures,
    )
    cumulative_window = Window.partitionBy(*_SENDER_COLUMNS).orderBy("turn")
    return dense_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in measures}
    )
