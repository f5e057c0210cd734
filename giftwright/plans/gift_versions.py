"""SCD Type 2 history of each gift, used to trace metrics that later exports changed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from giftwright.operators.ordering import with_running_totals_per_entity
from giftwright.operators.versions import deduplicate_snapshot
from giftwright.plans.incremental import LOAD_DATES, is_initialized, get_provenance
from giftwright.plans.models import Models
from giftwright.settings import AT_SNAPSHOT, Settings
from giftwright.sources.schemas import RAW_COLUMNS
from giftwright.sources.scratch import materialize, scratch_scope
from giftwright.sources.warehouse import Warehouse

HISTORY_TABLE = "gift_history"
# All ingested updates. A no-op update can start a version if a late-arriving one sorts before it.
UPDATE_LOG_TABLE = "gift_update_log"

_VALUE_COLUMNS = [name for name in RAW_COLUMNS["gifts"] if name != "gift_id"]
_STATE_COLUMNS = ["gift_id", "update_id", "valid_from", *_VALUE_COLUMNS]


def gift_history(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
    load_dates: Sequence[date] = LOAD_DATES,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each gift, so that earlier metrics can be traced."""
    models = Models.open(spark, source, settings)
    warehouse = Warehouse(spark, destination)
    if not is_initialized(warehouse, HISTORY_TABLE, models, ["gifts"]):
        initialize_history(warehouse, models)
    for _, updates in models.loads(load_dates):
        update_history(warehouse, updates)
    return warehouse.read(HISTORY_TABLE)


def initialize_history(warehouse: Warehouse, models: Models) -> None:
    """Write each gift in the snapshot as version 1 and create an empty update log."""
    initial = deduplicate_snapshot(
        models.stg_gifts.select("gift_id", *_VALUE_COLUMNS)
    ).selectExpr(
        "gift_id",
        "1L AS version_number",
        "update_id",
        "timestamp(NULL) AS valid_from",
        "timestamp(NULL) AS valid_to",
        "true AS is_current",
        *_VALUE_COLUMNS,
    )
    with warehouse.transaction(
        {"origin": get_provenance(models, ["gifts"])}
    ) as transaction:
        transaction.replace(HISTORY_TABLE, initial, bucket_by="gift_id")
        transaction.replace(
            UPDATE_LOG_TABLE,
            initial.select(_STATE_COLUMNS).limit(0),
            bucket_by="gift_id",
        )


def update_history(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge staged updates into the history, even if out of order. Replayed updates are no-ops."""
    with scratch_scope(), warehouse.transaction(
        warehouse.tag(HISTORY_TABLE)
    ) as transaction:
        incoming = (
            updates.withColumnRenamed("exported_at", "valid_from")
            .select(_STATE_COLUMNS)
            .distinct()
        )
        existing = _filter_by_gift_ids(transaction.read(UPDATE_LOG_TABLE), updates)
        new_updates = transaction.append(
            UPDATE_LOG_TABLE, incoming.join(existing, "update_id", "left_anti")
        )

        snapshot = (
            transaction.read(HISTORY_TABLE)
            .filter("update_id IS NULL")
            .select(_STATE_COLUMNS)
        )
        logged_updates = _filter_by_gift_ids(
            transaction.read(UPDATE_LOG_TABLE), new_updates
        )
        states = materialize(
            _filter_by_gift_ids(snapshot, new_updates).unionByName(logged_updates)
        )
        transaction.upsert(
            HISTORY_TABLE, materialize(number_versions(states)), "gift_id"
        )


def number_versions(states: DataFrame) -> DataFrame:
    """Collapse consecutive identical states into numbered versions with validity intervals.

    ``states`` must hold every state of the gifts it covers. A gift may have any number of them.
    """
    with_previous = with_running_totals_per_entity(
        states.select(
            "gift_id", "update_id", "valid_from", struct(*_VALUE_COLUMNS).alias("state")
        ),
        ["gift_id"],
        ["update_id"],
        previous=["state"],
    )
    changes = with_previous.filter("state IS DISTINCT FROM previous_state").drop(
        "previous_state"
    )
    latest_first = with_running_totals_per_entity(
        changes.selectExpr(
            "*", "update_id IS NULL AS is_original", "~update_id AS age"
        ),
        ["gift_id"],
        ["is_original", "age"],
        {"from_last": lit(1)},
        previous=["valid_from"],
    )
    return latest_first.selectExpr(
        "gift_id",
        "from_last_overall - from_last + 1 AS version_number",
        "update_id",
        "valid_from",
        "previous_valid_from AS valid_to",
        "from_last = 1 AS is_current",
        "state.*",
    )


def _filter_by_gift_ids(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return stored.join(updates.select("gift_id").distinct(), "gift_id", "left_semi")
