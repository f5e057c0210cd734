"""Test that incremental tables match a full rebuild, including after late or replayed loads."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from giftwright import AT_SNAPSHOT, Models, SegmentRule
from giftwright.plans import gift_versions, incremental, upkeep
from giftwright.plans.incremental import (
    CURRENT_GIFTS_TABLE,
    LOAD_DATES,
    IncrementalMarts,
)
from giftwright.session import temporary_options
from giftwright.sources.schemas import SourceError
from tests.comparing import assert_rows, assert_same_rows, query_duckdb_rows
from tests.exports import ExportBuilder

INCREMENTAL_MODELS = {
    "fct_gmv_daily": "gmv_daily_incremental",
    "fct_acceptance_rate": "acceptance_rate_incremental",
    "fct_sender_ltv": "sender_ltv_incremental",
}


@pytest.fixture
def eventful(tmp_path):
    """Write exports with one company per type of mart change, plus one unchanged company."""
    exports = ExportBuilder()
    gifts = exports.rows["gifts"]
    for sender_id in range(1, 7):
        exports.sender(sender_id, industry=f"trade {sender_id}")

    # A withdrawn acceptance reclassifies company 1 as mass outreach; the next load reverts it.
    for accepted in [3, *[2] * 9]:
        exports.batch(1, gifts=10, accepted=accepted)
    exports.update(gifts[0], accepted_at=None, final_amount_cents="0")
    exports.update(
        gifts[0], "2026-01-20", accepted_at="2025-03-09", final_amount_cents=None
    )
    # Company 2 is reclassified as mass outreach without any update, as its gifts mature.
    for _ in range(10):
        exports.batch(2, gifts=10, accepted=1, on="2025-12-28")
    # Company 3's only gift is reassigned to company 4, and an older update for it arrives late.
    exports.batch(3, gifts=1, accepted=1)
    exports.update(gifts[-1], "2026-01-25", final_amount_cents="1")
    exports.update(gifts[-1], batch_id=exports.batch(4))
    # User 7 has no update, but inherits company 2's new segment.
    exports.add("users", user_id=7, company_id=2)
    exports.batch(7, gifts=1, accepted=1)
    # Sender 5 reaches 180 days in January; sender 6 is unchanged.
    exports.batch(5, gifts=1, accepted=1, on="2025-07-20")
    exports.batch(6, gifts=2, accepted=1)
    # Update one gift without a batch and insert another.
    orphan_gift = exports.gift(None, "2025-02-01", accepted=True)
    exports.update(orphan_gift, final_amount_cents="1500")
    exports.update(orphan_gift, "2026-01-09", gift_id=9000, sent_at="2026-01-05")
    return exports.write(tmp_path / "exports")


def labels(warehouse):
    segments_df = warehouse.read(upkeep.SEGMENTS_TABLE)
    return segments_df.filter("company_id < 5").select("company_id", "sender_segment")


def test_segment_change_does_not_shuffle_history_of_other_companies(
    spark, eventful, warehouse, tmp_path, shuffled_rows
):
    exports = ExportBuilder.read(eventful)
    company_ids = range(100, 1100)
    num_days = 20
    for company_id in company_ids:
        exports.sender(company_id)
        batch_id = exports.batch(company_id)
        for day in range(num_days):
            exports.gift(
                batch_id, str(date(2025, 3, 1) + timedelta(day)), accepted=True
            )
    models = Models.open(spark, exports.write(tmp_path / "larger"))
    (day, first_load), _ = models.loads(LOAD_DATES)
    marts = IncrementalMarts(models, warehouse, ["fct_gmv_daily"])
    marts.start()
    low_broadcast_threshold = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with temporary_options(
        spark, low_broadcast_threshold
    ), shuffled_rows() as shuffle_row_counts:
        marts.apply(first_load, day)
    assert_rows(
        labels(warehouse), (1, "mass_outreach"), (2, "targeted"), (4, "targeted")
    )
    assert max(shuffle_row_counts) < len(company_ids) * num_days / 4


@pytest.mark.parametrize(
    "job",
    [
        incremental.gift_upsert,
        gift_versions.gift_history,
        incremental.gmv_daily_incremental,
    ],
)
def test_rejects_tables_with_mismatched_source_or_settings(
    spark, eventful, empty, warehouse, job
):
    job(spark, empty, warehouse.root, load_dates=LOAD_DATES[:1])
    other_settings = replace(AT_SNAPSHOT, rule=SegmentRule(min_gifts=10))
    for source, settings in ((eventful, AT_SNAPSHOT), (empty, other_settings)):
        with pytest.raises(SourceError, match="other exports or with other settings"):
            job(spark, source, warehouse.root, settings)


def test_uninitialized_marts_reject_load(spark, eventful, warehouse):
    models = Models.open(spark, eventful)
    with pytest.raises(ValueError, match="not started"):
        IncrementalMarts(models, warehouse).apply(models.updates, date(2026, 1, 7))


def test_gift_upsert_is_idempotent_and_order_independent(spark, awkward, warehouse):
    models = Models.open(spark, awkward)
    (_, first_load), (_, last_load) = models.loads(LOAD_DATES)
    incremental.store_snapshot(warehouse, models)
    for load in (last_load, first_load, last_load):
        incremental.merge_gift_updates(warehouse, load)
    expected = query_duckdb_rows(awkward, "SELECT * FROM gift_upsert")
    assert_same_rows(warehouse.read(CURRENT_GIFTS_TABLE), expected)


def test_late_update_turns_noop_update_into_new_version(spark, warehouse, tmp_path):
    exports = ExportBuilder()
    gift = exports.gift(1, "2025-03-01", accepted=True)
    exports.update(gift, "2026-01-20", final_amount_cents="5")
    exports.update(gift, "2026-01-02", sent_at="2025-03-01T01:00:00+01:00")
    models = Models.open(spark, exports.write(tmp_path / "exports"))
    (_, first_load), (_, last_load) = models.loads(LOAD_DATES)

    def apply_and_read_history(*loads):
        for load in loads:
            gift_versions.update_history(warehouse, load)
        history_df = warehouse.read(gift_versions.HISTORY_TABLE)
        return history_df.select(*history_df.columns[1:6], "final_amount_cents")

    gift_versions.initialize_history(warehouse, models)
    assert_rows(apply_and_read_history(first_load), (1, None, None, None, True, 1000))
    jan_2 = datetime(2026, 1, 2)
    jan_20 = datetime(2026, 1, 20)
    assert_rows(
        apply_and_read_history(last_load, models.updates),
        (1, None, None, jan_20, False, 1000),
        (2, 1, jan_20, jan_2, False, 5),
        (3, 2, jan_2, None, True, 1000),
    )
