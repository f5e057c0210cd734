"""The gift ledger that backs the incremental marts, and the logic to apply updates to it.

The ledger holds every gift version that the marts have counted, so that the latest one can be
retracted exactly. It is append-only and bucketed by ``gift_id``, so a load neither rewrites
nor shuffles it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, first, posexplode, struct

from giftwright.functions.lifecycle import is_matured, is_recent
from giftwright.operators import marts, segmentation, versions
from giftwright.operators.grouping import aggregate, compute_deltas, union_all
from giftwright.plans import upkeep
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Transaction

LEDGER_TABLE = "gift_ledger"


@dataclass(frozen=True)
class LoadChanges:
    """The change set to apply to the marts: new, updated and newly matured gifts.

    Attributes:
        before: Models over the affected gifts before the load, at the old as-of date.
        after: Models over those gifts after the load, with the new as-of date and segments.
        relabelled: The companies that changed from ``previous_segment`` to ``sender_segment``.
    """

    before: Models
    after: Models
    relabelled: DataFrame

    def change(
        self, compute_totals: Callable[[Models], DataFrame], keys: Sequence[str]
    ) -> DataFrame:
        """Compute the load's deltas for additive totals that do not depend on segments."""
        return compute_deltas(
            compute_totals(self.after), compute_totals(self.before), keys
        )


def initialize_ledger(transaction: Transaction, models: Models) -> Models:
    """Write the ledger and segments from the deduplicated snapshot, and return models over them."""
    gifts = versions.deduplicate_snapshot(models.stg_gifts.select(*marts.GIFT_INPUTS))
    ledger = transaction.replace(LEDGER_TABLE, gifts, bucket_by="gift_id")
    activity = _get_batch_activity(models.over(ledger))
    stored = transaction.replace(
        upkeep.BATCH_ACTIVITY_TABLE, activity, bucket_by="batch_id"
    )
    segments = upkeep.label_companies(stored, models.settings.rule)
    return models.over(
        ledger, transaction.replace(upkeep.SEGMENTS_TABLE, segments, "company_id")
    )


def apply_load(
    transaction: Transaction,
    models: Models,
    updates: DataFrame,
    old_settings: Settings,
    new_settings: Settings,
) -> LoadChanges:
    """Apply staged updates to the ledger and segments, advancing them to the new as-of date."""
    subset = models.over_part(
        get_affected_versions(
            transaction.read(LEDGER_TABLE), updates, old_settings, new_settings
        )
    )
    affected = materialize(subset.context.attach(subset.gifts, *marts.CONTEXT_INPUTS))
    new_versions = affected.filter("NOT was_counted").select(
        *marts.GIFT_INPUTS, "update_id"
    )
    transaction.append(LEDGER_TABLE, new_versions)

    before = models.over(affected.filter("was_counted"), settings=old_settings)
    after = models.over(affected.filter("is_counted"), settings=new_settings)
    deltas = compute_deltas(
        _get_batch_activity(after), _get_batch_activity(before), segmentation.BATCH_KEY
    )
    # Materialize so Spark knows this is small and joins it without shuffling the full history.
    relabelled = materialize(
        upkeep.add_batch_activity(transaction, deltas, new_settings.rule)
    )
    return LoadChanges(
        before,
        after.over(after.gifts, transaction.read(upkeep.SEGMENTS_TABLE)),
        relabelled,
    )


def get_affected_versions(
    ledger: DataFrame,
    updates: DataFrame,
    old_settings: Settings,
    new_settings: Settings,
) -> DataFrame:
    """Return the gift versions that are superseded, added or newly matured in a load.

    ``was_counted`` and ``is_counted`` flag whether each version counts before and after the load.
    """
    version = struct("update_id", *marts.GIFT_INPUTS)
    incoming = aggregate(updates, ["gift_id"], new=F.max(version))
    version_pairs = aggregate(
        incoming.join(
            ledger.select("gift_id", version.alias("old")), "gift_id", "left"
        ),
        ["gift_id"],
        old=F.max("old"),
        new=first("new"),
    )
    changed = (
        version_pairs.filter("(new.update_id <= old.update_id) IS NOT TRUE")
        .select(posexplode(array("old", "new")).alias("side", "version"))
        .filter("version IS NOT NULL")
        .selectExpr("version.*", "side = 0 AS was_counted", "side = 1 AS is_counted")
    )
    candidates = ledger.filter(is_recent(old_settings) & is_matured(new_settings))
    maturing = versions.drop_superseded(
        versions.drop_superseded(candidates, ledger), updates
    )
    return union_all(
        [changed, maturing.selectExpr("*", "true was_counted", "true is_counted")]
    )


def _get_batch_activity(models: Models) -> DataFrame:
    return segmentation.batch_activity(models.gifts, models.context, models.settings)
