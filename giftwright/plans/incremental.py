"""Incremental loads that apply the update feed to stored gifts and marts without a full rebuild.

Each load is a single warehouse transaction and is atomic and idempotent: an interrupted load
changes nothing, and a rerun is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from giftwright.operators import staging, versions
from giftwright.plans.ledger import LEDGER_TABLE, apply_load, initialize_ledger
from giftwright.plans.models import MARTS, Models
from giftwright.plans.restating import INCREMENTAL_MARTS
from giftwright.settings import AT_SNAPSHOT, Settings
from giftwright.sources.raw import RawTables
from giftwright.sources.schemas import RAW_COLUMNS, SOURCE_TABLES, SourceError
from giftwright.sources.scratch import materialize, scratch_scope
from giftwright.sources.warehouse import Warehouse

# Default load dates for the update feed.
LOAD_DATES = (date(2026, 1, 7), date(2026, 1, 31))

CURRENT_GIFTS_TABLE = "current_gifts"


def get_provenance(models: Models, tables: Sequence[str]) -> dict[str, Any]:
    """Return an initial build's settings and, for file sources, the fingerprint of ``tables``."""
    fingerprint = (
        models.raw.fingerprint(tables) if isinstance(models.raw, RawTables) else None
    )
    return {"source": fingerprint, "settings": models.settings.to_dict()}


def is_initialized(
    warehouse: Warehouse, name: str, models: Models, tables: Sequence[str]
) -> bool:
    """Return whether an incremental table exists, raising if its provenance does not match."""
    if name in warehouse and warehouse.tag(name).get("origin") != get_provenance(
        models, tables
    ):
        raise SourceError(
            f"{name} in {warehouse.root} was built from other exports or with other settings; "
            "start again in a new destination"
        )
    return name in warehouse


def last_export_date(models: Models) -> date:
    """Return the update feed's latest export date or the as-of date, whichever is later."""
    max_export_date = models.updates.agg(F.max(to_date("exported_at"))).first()[0]
    return max(max_export_date or date.min, models.settings.as_of)


def store_snapshot(warehouse: Warehouse, models: Models) -> None:
    """Write deduplicated staged gifts. Flags are derived last to keep them out of the shuffle."""
    staged = models.stg_gifts
    gifts = versions.deduplicate_snapshot(staged.select(*RAW_COLUMNS["gifts"]))
    flagged = staging.flag_lifecycle(gifts, models.settings).select(
        *staged.columns, "update_id"
    )
    with warehouse.transaction(
        {"origin": get_provenance(models, ["gifts"])}
    ) as transaction:
        transaction.replace(CURRENT_GIFTS_TABLE, flagged, bucket_by="gift_id")


def merge_gift_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert new and changed gifts. An older update never overwrites a newer one."""
    with scratch_scope(), warehouse.transaction(
        warehouse.tag(CURRENT_GIFTS_TABLE)
    ) as transaction:
        stored = transaction.read(CURRENT_GIFTS_TABLE)
        changed = materialize(
            versions.get_unapplied_versions(updates, stored).select(*stored.columns)
        )
        if not changed.isEmpty():
            transaction.upsert(CURRENT_GIFTS_TABLE, changed, "gift_id")


def gift_upsert(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
    load_dates: Sequence[date] = LOAD_DATES,
) -> DataFrame:
    """Upsert the update feed into the stored staged gifts, keeping the latest version of each."""
    models = Models.open(spark, source, settings)
    warehouse = Warehouse(spark, destination)
    if not is_initialized(warehouse, CURRENT_GIFTS_TABLE, models, ["gifts"]):
        store_snapshot(warehouse, models)
    for _, updates in models.loads(load_dates):
        merge_gift_updates(warehouse, updates)
    return warehouse.read(CURRENT_GIFTS_TABLE)


class IncrementalMarts:
    """Incrementally maintained marts over the current version of every gift.

    A gift is restated when it has a newer version, when it matures, or when its company changes
    segment. If the five source tables or the settings change, loads are rejected until
    :meth:`start` is called again.

    Args:
        models: The source tables and settings of the initial build.
        warehouse: A warehouse used exclusively for the marts and their state tables.
        names: The marts to maintain.
    """

    def __init__(
        self, models: Models, warehouse: Warehouse, names: Sequence[str] = MARTS
    ) -> None:
        if not set(names) <= set(MARTS):
            raise ValueError(f"Only these marts can be maintained: {', '.join(MARTS)}")
        self._models = models
        self._warehouse = warehouse
        self._names = sorted(names)

    def start(self) -> None:
        """Build the marts from the deduplicated snapshot."""
        tag = {
            "origin": get_provenance(self._models, SOURCE_TABLES),
            "marts": self._names,
            "as_of": self._models.settings.as_of.isoformat(),
        }
        with self._warehouse.transaction(tag) as transaction:
            initial_models = initialize_ledger(transaction, self._models)
            for name in self._names:
                INCREMENTAL_MARTS[name].start(transaction, initial_models)

    def apply(self, updates: DataFrame, as_of: date) -> None:
        """Apply one load of staged updates and advance to ``as_of``. The date never decreases."""
        models = self._models
        warehouse = self._warehouse
        tag = self._warehouse.tag(LEDGER_TABLE)
        if (
            not is_initialized(warehouse, LEDGER_TABLE, models, SOURCE_TABLES)
            or tag["marts"] != self._names
        ):
            raise SourceError(
                f"{warehouse.root} was not started with the marts {self._names}"
            )
        old_settings = replace(models.settings, as_of=date.fromisoformat(tag["as_of"]))
        new_settings = replace(old_settings, as_of=max(as_of, old_settings.as_of))

        new_tag = tag | {"as_of": new_settings.as_of.isoformat()}
        with scratch_scope(), warehouse.transaction(new_tag) as transaction:
            changes = apply_load(
                transaction, models, updates, old_settings, new_settings
            )
            for name in self._names:
                INCREMENTAL_MARTS[name].restate(transaction, changes)


def run_incremental_loads(
    models: Models,
    warehouse: Warehouse,
    names: Sequence[str],
    load_dates: Sequence[date],
) -> None:
    """Initialize the marts if the warehouse is new, then apply each load of updates in order."""
    marts = IncrementalMarts(models, warehouse, names)
    if LEDGER_TABLE not in warehouse:
        marts.start()
    for as_of, updates in models.loads(load_dates):
        marts.apply(updates, as_of)


def gmv_daily_incremental(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
    load_dates: Sequence[date] = LOAD_DATES,
) -> DataFrame:
    """Incrementally update the GMV mart with late-arriving acceptances and corrections."""
    warehouse = Warehouse(spark, destination)
    run_incremental_loads(
        Models.open(spark, source, settings), warehouse, ["fct_gmv_daily"], load_dates
    )
    return warehouse.read("fct_gmv_daily")


def acceptance_rate_incremental(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
    load_dates: Sequence[date] = LOAD_DATES,
) -> DataFrame:
    """Incrementally update the acceptance mart as cohorts mature and late changes arrive."""
    warehouse = Warehouse(spark, destination)
    run_incremental_loads(
        Models.open(spark, source, settings),
        warehouse,
        ["fct_acceptance_rate"],
        load_dates,
    )
    return warehouse.read("fct_acceptance_rate")


def sender_ltv_incremental(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
    load_dates: Sequence[date] = LOAD_DATES,
) -> DataFrame:
    """Incrementally update the sender LTV mart as gifts change and 180-day windows close."""
    warehouse = Warehouse(spark, destination)
    run_incremental_loads(
        Models.open(spark, source, settings), warehouse, ["fct_sender_ltv"], load_dates
    )
    return warehouse.read("fct_sender_ltv")
