"""Test report properties beyond row equality: reconciled totals and accurate estimates."""

from datetime import date

import pytest

from giftwright import Settings
from giftwright.reports import history, maturity, revenue, update_feed
from tests.comparing import assert_rows, collect_by_key, records, query_duckdb_rows
from tests.exports import SNAPSHOT, ExportBuilder


def test_each_update_is_compared_with_previous_version(spark, tmp_path):
    exports = ExportBuilder()
    gift = exports.gift(1, "2025-12-30", accepted=True, accepted_at=str(SNAPSHOT))
    steps = [
        ({"accepted_at": "2026-01-01"}, "censoring_resolved", 0),
        ({}, "no_change", 0),
        ({"shipped_at": "2026-01-02"}, "times_changed", 0),
        ({"was_swapped": "true"}, "details_changed", 0),
        ({"final_amount_cents": "1300"}, "charge_changed", 300),
        ({"batch_id": None}, "batch_changed", 0),
        ({"accepted_at": None}, "acceptance_withdrawn", -1300),
        ({"accepted_at": "2026-01-02"}, "acceptance_added", 1300),
        ({"gift_id": 2}, "new_gift", 1300),
    ]
    for changes, _, _ in steps:
        gift = gift | changes
        exports.add("gift_updates", **exports.update(gift))
    effects = update_feed.update_effects(spark, exports.write(tmp_path))
    assert_rows(
        effects, *((date(2026, 1, 2), effect, 1, cents) for _, effect, cents in steps)
    )


def test_update_deltas_sum_to_gmv_change(spark, awkward):
    gmv_query = (
        "SELECT sum(final_amount_cents) AS cents FROM {} WHERE accepted_at >= opened_at"
    )
    [before] = query_duckdb_rows(
        awkward, gmv_query.format("(SELECT DISTINCT * FROM stg_gifts)")
    )
    [after] = query_duckdb_rows(awkward, gmv_query.format("gift_upsert"))
    effects = records(update_feed.update_effects(spark, awkward))
    assert (
        sum(row["gmv_delta_cents"] for row in effects)
        == after["cents"] - before["cents"]
    )


def test_june_nowcast_approximates_final_acceptances(spark, sample_data):
    source = str(sample_data / "sf0.1")
    cohorts = records(
        maturity.acceptance_nowcast(spark, source, Settings(date(2025, 6, 30)))
    )
    [final] = query_duckdb_rows(
        source,
        """SELECT count(*) AS accepted FROM judged_gifts
        WHERE is_booked AND sent_date BETWEEN '2025-06-17' AND '2025-06-30'""",
    )
    projected = sum(row["gifts_sent"] * row["projected_rate"] for row in cohorts)
    assert sum(row["accepted_so_far"] for row in cohorts) < 0.8 * final["accepted"]
    assert projected == pytest.approx(final["accepted"], rel=0.05)


def test_recurring_peak_is_attributed_to_seasonality_not_trend(spark, tmp_path):
    exports = ExportBuilder()
    for year in (2024, 2025):
        for month in range(1, 13):
            cents = "13000" if month == 11 else "1000"
            exports.gift(
                None, f"{year}-{month:02d}-15", accepted=True, final_amount_cents=cents
            )
    exports.gift(None, "2025-12-30", accepted=True, accepted_at=str(SNAPSHOT))
    months = collect_by_key(
        revenue.gmv_seasonality(spark, exports.write(tmp_path)), "month_start"
    )
    assert months[date(2025, 11, 1)]["season_index"] == 6.5
    assert [row["adjusted_cents"] for row in months.values()] == [2000] * 24


def test_monthly_gmv_uses_point_in_time_segment(spark, tmp_path):
    exports = ExportBuilder()
    exports.sender(1)
    exports.batch(1, gifts=10, accepted=5, on="2025-01-10")
    exports.batch(1, gifts=90, accepted=1, on="2025-02-10")
    assert_rows(
        history.gmv_by_historical_segment(spark, exports.write(tmp_path)),
        (date(2025, 1, 1), "targeted", "mass_outreach", 1, 5, 5000),
        (date(2025, 2, 1), "mass_outreach", "mass_outreach", 1, 1, 1000),
    )
