"""Gift versioning. The snapshot row is the oldest version; the highest update ID is the latest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from giftwright.functions.times import start_of_day
from giftwright.operators.grouping import aggregate, get_latest_per_key
from giftwright.operators.staging import cast_raw_column
from giftwright.sources.schemas import ColumnKind


def deduplicate_snapshot(gifts: DataFrame) -> DataFrame:
    """Deduplicate the snapshot by ``gift_id`` and add a null ``update_id``.

    Nearly all IDs are unique, so sorting uses far less memory than hash aggregation.
    Spark drops duplicates both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("gift_id").orderBy("gift_id"))
    deduplicated = (
        gifts.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")
    )
    return deduplicated.withColumn("update_id", lit(None).cast("long"))


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each updated gift."""
    return get_latest_per_key(updates.drop("exported_at"), ["gift_id"], "update_id")


def get_unapplied_versions(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each gift's latest update if it is newer than the stored row or the gift is new."""
    return _anti_join_updates(
        get_latest_versions(updates), stored, "update_id <= other_update_id"
    )


def drop_superseded(gifts: DataFrame, other_versions: DataFrame) -> DataFrame:
    """Drop rows that have a newer version in ``other_versions``."""
    return _anti_join_updates(
        gifts, other_versions, "(update_id >= other_update_id) IS NOT TRUE"
    )


def get_current_versions(gifts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of each gift across both tables, with the columns of ``gifts``."""
    updated = get_latest_versions(updates.select(*gifts.columns, "update_id"))
    return (
        deduplicate_snapshot(gifts)
        .join(updated, "gift_id", "left_anti")
        .unionByName(updated)
    )


def split_into_loads(
    updates: DataFrame, load_dates: Sequence[date]
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each load date with the updates exported since the previous load date.

    The last load includes all remaining updates. Raw updates are accepted so that each load only
    parses its own rows.
    """
    source_type = updates.schema["exported_at"].dataType
    exported_at = cast_raw_column("exported_at", ColumnKind.EXPORT_TIME, source_type)
    remaining = updates
    for load_date in sorted(load_dates)[:-1]:
        is_in_load = (
            exported_at < start_of_day(load_date + timedelta(days=1))
        ).eqNullSafe(True)
        yield load_date, remaining.filter(is_in_load)
        remaining = remaining.filter(~is_in_load)
    yield max(load_dates), remaining


def _anti_join_updates(
    gifts: DataFrame, other_versions: DataFrame, drop_condition: str
) -> DataFrame:
    """Drop gifts whose latest update in ``other_versions`` matches ``drop_condition``.

    Only an update can supersede a version, so the scan of ``other_versions`` skips snapshot rows.
    """
    updates = other_versions.filter("update_id IS NOT NULL").selectExpr(
        "gift_id AS other_gift_id", "update_id AS other_update_id"
    )
    latest = aggregate(
        updates, ["other_gift_id"], other_update_id=F.max("other_update_id")
    )
    return gifts.join(
        latest, expr(f"gift_id = other_gift_id AND {drop_condition}"), "left_anti"
    )
