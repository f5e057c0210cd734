"""Edge-case tests for reports, using small exports with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from giftwright import Models, Settings
from giftwright.reports import (
    acceptance,
    backfill,
    dropoff_causes,
    funnel,
    history,
    monitoring,
    revenue,
    senders,
)
from tests.comparing import assert_rows, collect_by_key
from tests.exports import SNAPSHOT, ExportBuilder


@pytest.fixture
def exports():
    """Return an export builder with one company and one sender, both with ID 1."""
    builder = ExportBuilder()
    builder.sender(1)
    return builder


def test_rate_shift_of_exactly_five_points_does_not_alert(spark):
    rows = [
        (date(2025, 3, 1), 100, 30, None, False),
        (date(2025, 3, 29), 100, 35, 0.30, False),
        (date(2025, 3, 30), 1000, 299, 0.35, True),
        (date(2025, 4, 28), 1, 1, None, False),
    ]
    mart_df = spark.createDataFrame(
        [row[:3] for row in rows],
        "sent_date date, gifts_sent long, gifts_accepted long",
    )
    alerts_df = acceptance.flag_rate_shifts(
        mart_df.withColumn("sender_segment", lit("targeted"))
    )
    assert_rows(alerts_df.drop("sender_segment", "acceptance_rate"), *rows)


def test_segment_that_changes_and_reverts_has_three_validity_intervals(
    spark, exports, tmp_path
):
    exports.batch(1, gifts=60, accepted=60, on="2025-01-31")
    exports.batch(1, gifts=50, accepted=50, on="2025-02-01")
    for _ in range(2):
        exports.batch(1, gifts=1, accepted=1, on="2025-05-10")
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)
    may = date(2025, 5, 31)
    assert_rows(
        history.segment_history(spark, exports.write(tmp_path)),
        (1, january, february, "targeted", False),
        (1, february, may, "mass_outreach", False),
        (1, may, None, "targeted", True),
    )


def test_rolling_metrics_include_days_without_activity(spark, exports, tmp_path):
    exports.batch(1, gifts=4, accepted=1, on="2025-12-01", final_amount_cents="700")
    exports.batch(1, gifts=1, accepted=1, on="2025-12-07", final_amount_cents="1400")
    metrics_by_date = collect_by_key(
        monitoring.fct_metrics_daily(spark, exports.write(tmp_path)), "metric_date"
    )
    columns = (
        "gmv_cents",
        "active_senders",
        "acceptance_rate",
        "gmv_avg_7d",
        "acceptance_rate_7d",
    )
    assert len(metrics_by_date) == 31
    assert [
        [metrics_by_date[date(2025, 12, day)][name] for name in columns]
        for day in (2, 7, 8, 14)
    ] == [
        [0, 0, None, 100, 0.25],
        [1400, 1, 1, 300, 0.4],
        [0, 0, None, 200, 1],
        [0, 0, None, 0, None],
    ]


def test_backlog_is_non_negative_with_out_of_order_stages(spark, exports, tmp_path):
    exports.gift(
        1,
        "2025-03-02",
        accepted=True,
        shipped_at="2025-03-01",
        delivered_at="2025-03-04",
    )
    exports.gift(
        1,
        "2025-03-02",
        accepted=True,
        shipped_at="2025-03-05",
        delivered_at="2025-03-03",
    )
    exports.gift(1, "2025-03-03", accepted=True, delivered_at="2025-03-01")
    exports.gift(1, "2025-03-05", accepted=True, shipped_at=str(SNAPSHOT))
    assert_rows(
        funnel.fulfilment_backlog_daily(
            spark, exports.write(tmp_path), Settings(date(2025, 3, 5))
        ),
        (date(2025, 3, 2), 1, 1, 2000),
        (date(2025, 3, 3), 0, 1, 1000),
        (date(2025, 3, 4), 0, 0, 0),
        (date(2025, 3, 5), 1, 0, 1000),
    )


def test_reallocation_preserves_censored_gift_and_gmv_totals(spark, exports, tmp_path):
    for day in (2, 3, 3, 3, 5):
        exports.gift(1, "2025-03-01", accepted=True, accepted_at=f"2025-03-0{day}")
    for sent_at in ("2025-12-30", "2025-12-01", None):
        exports.gift(
            1, sent_at, accepted=True, opened_at="2025-12-30", accepted_at=str(SNAPSHOT)
        )
    assert_rows(
        revenue.censored_gmv_reallocation(spark, exports.write(tmp_path)),
        (date(2025, 12, 31), 2.0, 2000.0),
        (date(2026, 1, 1), 0.75, 750.0),
        (date(2026, 1, 3), 0.25, 250.0),
    )


def test_survival_curve_counts_gift_at_risk_only_until_censored(
    spark, exports, tmp_path
):
    for accepted_at in ("2025-03-02", "2025-03-06"):
        exports.gift(None, "2025-03-01", accepted=True, accepted_at=accepted_at)
    exports.gift(None, "2025-03-01")
    exports.gift(None, "2025-12-29", accepted=True, accepted_at=str(SNAPSHOT))
    assert_rows(
        acceptance.acceptance_survival_curve(spark, exports.write(tmp_path)),
        (None, 1, 4, 1, 0.25),
        (None, 5, 2, 1, 0.625),
    )


def test_cohort_cumulative_gmv_carries_forward_through_inactive_month(
    spark, exports, tmp_path
):
    exports.add("users", user_id=2, company_id=1)
    exports.batch(1, gifts=2, accepted=2, on="2025-10-31")
    exports.batch(2, gifts=1, on="2025-10-01")
    exports.batch(2, gifts=1, accepted=1, on="2025-12-01")
    curves_df = senders.sender_cohort_curves(spark, exports.write(tmp_path))
    assert_rows(
        curves_df.drop("cohort_month", "sender_segment"),
        (0, 2, 2, 1.0, 2000, 10.0),
        (1, 2, 0, 0.0, 2000, 10.0),
        (2, 2, 1, 0.5, 3000, 15.0),
    )


def test_anchors_are_compared_only_where_both_windows_are_complete(
    spark, exports, tmp_path
):
    anchor_dates_by_user = {
        2: ("2024-11-01", "2025-01-01"),
        3: ("2025-01-01", "2025-09-22"),
        4: ("2025-09-22", "2025-01-01"),
    }
    for user_id, (signup_date, first_batch_date) in anchor_dates_by_user.items():
        exports.add("users", user_id=user_id, company_id=1, created_at=signup_date)
        exports.batch(user_id, gifts=1, accepted=1, on=first_batch_date)
    exports.batch(2, gifts=2, accepted=2, on="2025-06-01")
    source = exports.write(tmp_path)
    assert_rows(
        senders.signup_anchor_comparison(spark, source),
        ("targeted", "before_first_batch", 2, 2, 1, 1, 3000, 1000, 0),
        ("targeted", "after_first_batch", 1, 1, 0, 1, 0, 0, 0),
    )
    ltv_by_sender = collect_by_key(
        Models.open(spark, source).fct_sender_ltv, "sender_user_id"
    )
    assert (
        ltv_by_sender[2]["gmv_first_180d_usd"],
        ltv_by_sender[3]["gmv_first_180d_usd"],
    ) == (30, None)


@pytest.mark.parametrize(
    ("mart", "column"),
    [("fct_gmv_daily", "gmv_cents"), ("fct_acceptance_rate", "gifts_sent")],
)
def test_reconciliation_detects_corrupted_mart(spark, refreshed, mart, column):
    models = Models.open(spark, refreshed)
    corrupted_col = expr(f"{column} + int(plan_type <=> 'pro')")
    setattr(models, mart, getattr(models, mart).withColumn(column, corrupted_col))
    unbalanced_df = monitoring.reconcile_marts(models).filter("NOT is_balanced")
    assert_rows(unbalanced_df.select("plan_type").distinct(), ("pro",))


def test_censored_gmv_share_shrinks_at_coarser_grains(spark, exports, tmp_path):
    for day, gift_count in (("2025-11-03", 1), ("2025-12-01", 2)):
        exports.batch(1, gifts=gift_count, accepted=gift_count, on=day)
    exports.batch(1, gifts=5, accepted=5, on="2025-12-31", accepted_at=str(SNAPSHOT))
    exports.batch(1, gifts=1, accepted=1, on="2025-12-31", shipped_at=str(SNAPSHOT))
    assert_rows(
        revenue.year_end_distortion(spark, exports.write(tmp_path)).drop(
            "sender_segment"
        ),
        ("day", date(2025, 12, 31), 6000, 5000, 1000, 0, 5 / 6, 1500.0, 4.0),
        ("week", date(2025, 12, 29), 6000, 5000, 1000, 0, 5 / 6, 1500.0, 4.0),
        ("month", date(2025, 12, 1), 8000, 5000, 1000, 2000, 5 / 8, 1000.0, 8.0),
        ("year", date(2025, 1, 1), 9000, 5000, 1000, 3000, 5 / 9, None, None),
    )


def test_decay_curve_includes_days_without_acceptances(spark, exports, tmp_path):
    for accepted_at in ("2025-03-04 23:59:58", "2025-03-05 23:59:59", None):
        exports.gift(
            None, "2025-03-01", opened_at="2025-03-03 23:59:59", accepted_at=accepted_at
        )
    exports.gift(None, "2025-03-01", opened_at="2025-03-04")
    exports.gift(None, "2025-03-01", opened_at="2025-03-04", accepted_at=str(SNAPSHOT))
    assert_rows(
        dropoff_causes.open_to_accept_decay(spark, exports.write(tmp_path)),
        (None, 1, 0, 3, 1, 1 / 3, 2 / 3),
        (None, 1, 1, 2, 0, 0.0, 0.5),
        (None, 1, 2, 2, 1, 0.5, 0.5),
        (None, 3, 0, 1, 0, 0.0, 0.0),
    )


def test_backfill_is_point_in_time_and_overwrites_only_requested_dates(
    spark, exports, tmp_path
):
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)
    batch_id = exports.batch(1, gifts=1, accepted=1, on="2025-01-01")
    for opened_at in ("2025-01-02", None):
        exports.gift(
            batch_id, "2025-01-01", True, opened_at=opened_at, accepted_at="2025-02-01"
        )

    def run_backfill(folder, as_of_dates):
        source = exports.write(tmp_path / folder)
        metrics_df = backfill.metrics_backfill(
            spark, source, str(tmp_path / "out"), as_of_dates=as_of_dates
        )
        return metrics_df.select("as_of_date", "gmv_cents", "matured_sent", "ltv_cents")

    assert_rows(
        run_backfill("a", [january, february]),
        (january, 1000, 3, 1000),
        (february, 2000, 2, 3000),
    )
    exports.gift(batch_id, "2025-01-01", accepted=True)
    assert_rows(
        run_backfill("b", [february]),
        (january, 1000, 3, 1000),
        (february, 3000, 3, 4000),
    )
