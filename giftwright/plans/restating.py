"""Initial build of each mart from the ledger, and incremental updates for subsequent loads.

Each mart is backed by per-company or per-sender subtotals. When a company changes segment, its
history is restated from these subtotals without rescanning its gifts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from giftwright.functions.arithmetic import sum_or_zero
from giftwright.operators import marts, sender_value
from giftwright.operators.grouping import (
    sum_by_group,
    aggregate,
    compute_deltas,
    union_all,
)
from giftwright.operators.joins import lookup, rows_with
from giftwright.plans import upkeep
from giftwright.plans.ledger import LoadChanges
from giftwright.plans.models import Models
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Transaction

FIRST_ACTIVITY_TABLE = "first_activity"
SENDER_SUBTOTALS_TABLE = "sender_sendings"

_SENDER_SUBTOTAL_KEY = ("sender_user_id", "sent_at")


@dataclass(frozen=True)
class DailyMart:
    """A mart of additive measures grouped by day, segment and other dimensions.

    Attributes:
        key: The mart's key columns.
        subtotals: Name of the state table of deltas, keyed by company instead of segment.
        totals: Aggregates gifts by the given columns.
        tables: Builds the output DataFrames from the totals, keyed by table name.
        add: Applies deltas to the output tables.
    """

    key: Sequence[str]
    subtotals: str
    totals: Callable[[Models, Sequence[str]], DataFrame]
    tables: Callable[[DataFrame], dict[str, DataFrame]]
    add: Callable[[Transaction, DataFrame], None]

    def start(self, transaction: Transaction, models: Models) -> None:
        """Write the initial mart and its subtotals."""
        subtotals = transaction.replace(self.subtotals, self._per_company(models))
        measures = [name for name in subtotals.columns if name not in self._company_key]
        totals = sum_by_group(
            models.context.attach(subtotals, "sender_segment"), self.key, measures
        )
        for name, df in self.tables(totals).items():
            transaction.replace(name, df)

    def restate(self, transaction: Transaction, load: LoadChanges) -> None:
        """Apply the load's deltas using the new segments and restate reclassified companies."""
        history = lookup(
            transaction.read(self.subtotals), load.relabelled, "company_id", "inner"
        )
        deltas = load.change(self._per_company, self._company_key)
        appended_deltas = transaction.append(self.subtotals, deltas)
        segment_deltas = load.after.context.attach(
            appended_deltas, "sender_segment"
        ).drop("company_id")
        added = segment_deltas.union(history.select(segment_deltas.columns))
        removed = history.withColumn("sender_segment", col("previous_segment"))
        self.add(
            transaction,
            compute_deltas(added, removed.select(segment_deltas.columns), self.key),
        )

    @property
    def _company_key(self) -> list[str]:
        return ["company_id" if name == "sender_segment" else name for name in self.key]

    def _per_company(self, models: Models) -> DataFrame:
        return self.totals(models, self._company_key)


class SenderValueMart:
    """The sender lifetime value (LTV) mart.

    First and last send times are not additive, so deltas are stored per sender and send time.
    They are bucketed by sender so they can be aggregated without a shuffle.
    """

    def start(self, transaction: Transaction, models: Models) -> None:
        """Write the initial mart, its subtotals and each sender's first activity."""
        models.first_activity = transaction.replace(
            FIRST_ACTIVITY_TABLE, models.first_activity
        )
        totals = _compute_sender_totals(
            transaction.replace(
                SENDER_SUBTOTALS_TABLE,
                _compute_sender_subtotals(models),
                "sender_user_id",
            )
        )
        transaction.replace(
            "fct_sender_ltv", _build_sender_ltv_rows(totals, models), "sender_user_id"
        )

    def restate(self, transaction: Transaction, load: LoadChanges) -> None:
        """Recompute senders whose gifts or segment changed, or whose early value window closed."""
        before = load.before
        after = load.after
        key = "sender_user_id"
        before.first_activity = after.first_activity = transaction.read(
            FIRST_ACTIVITY_TABLE
        )
        deltas = transaction.append(
            SENDER_SUBTOTALS_TABLE,
            load.change(_compute_sender_subtotals, _SENDER_SUBTOTAL_KEY),
        )
        stored_ltv = transaction.read("fct_sender_ltv")
        reclassified = lookup(stored_ltv, load.relabelled, "company_id", "left_semi")
        newly_closed_windows = stored_ltv.filter(
            sender_value.window_is_complete(after.settings)
            & ~sender_value.window_is_complete(before.settings)
        )
        affected_senders = union_all(
            df.select(key) for df in (deltas, reclassified, newly_closed_windows)
        )
        totals = rows_with(
            _compute_sender_totals(transaction.read(SENDER_SUBTOTALS_TABLE)),
            affected_senders.distinct(),
            [key],
        )
        updates = materialize(_build_sender_ltv_rows(totals, after))
        transaction.upsert(
            "fct_sender_ltv", updates, key, delete_if=col("gifts_sent") == 0
        )


INCREMENTAL_MARTS = {
    "fct_gmv_daily": DailyMart(
        marts.GMV_KEY,
        "company_gmv",
        lambda models, group_cols: marts.gmv_totals(
            models.gifts, models.context, group_cols
        ),
        lambda totals: {
            upkeep.GMV_TOTALS_TABLE: totals,
            "fct_gmv_daily": marts.finalize_gmv(totals),
        },
        upkeep.add_gmv,
    ),
    "fct_acceptance_rate": DailyMart(
        marts.ACCEPTANCE_KEY,
        "company_cohorts",
        lambda models, group_cols: marts.aggregate_acceptance(
            models.gifts, models.context, models.settings, group_cols
        ),
        lambda totals: {"fct_acceptance_rate": marts.with_acceptance_rate(totals)},
        upkeep.add_acceptance,
    ),
    "fct_sender_ltv": SenderValueMart(),
}


def _compute_sender_subtotals(models: Models) -> DataFrame:
    """Aggregate by sender and send time, with non-null counts to distinguish a 0 sum from null."""
    value = sender_value.gift_value()
    early_value = when(
        sender_value.sent_within(models.settings.value_window_days), value
    )
    return aggregate(
        models.context.attach(models.gifts, "sender_user_id", "first_active_at"),
        _SENDER_SUBTOTAL_KEY,
        **marts.acceptance_counts(),
        cents=sum_or_zero(value),
        valued=count(value),
        early_cents=sum_or_zero(early_value),
        early_valued=count(early_value),
    )


def _compute_sender_totals(deltas: DataFrame) -> DataFrame:
    """Aggregate deltas to one row per sender. Senders whose deltas cancel out have 0 gifts."""
    sent_at = expr("if(gifts_sent > 0, sent_at, NULL)")
    return aggregate(
        sum_by_group(
            deltas,
            _SENDER_SUBTOTAL_KEY,
            [name for name in deltas.columns if name not in _SENDER_SUBTOTAL_KEY],
        ),
        ["sender_user_id"],
        gifts_sent=F.sum("gifts_sent"),
        gifts_accepted=F.sum("gifts_accepted"),
        gmv_lifetime_cents=expr("if(sum(valued) > 0, sum(cents), NULL)"),
        early_cents=expr("if(sum(early_valued) > 0, sum(early_cents), NULL)"),
        first_sent_at=F.min(sent_at),
        last_sent_at=F.max(sent_at),
    )


def _build_sender_ltv_rows(totals: DataFrame, models: Models) -> DataFrame:
    enriched_totals = models.context.attach(totals, *sender_value.SENDER_COLUMNS)
    return sender_value.finalize_sender_ltv(enriched_totals, models.settings)
