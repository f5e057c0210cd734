"""Tests that sketches stay within their error bounds and reports recover simulated effects."""

import random
from datetime import datetime, timedelta
from fractions import Fraction
from math import ceil

import pytest

from giftwright.reports import (
    acceptance,
    dropoff_causes,
    health_score,
    recipients,
    segments,
)
from tests.comparing import collect_by_key, records, query_duckdb_rows
from tests.exports import ExportBuilder


@pytest.fixture(params=["awkward", "empty", "sample"])
def source(request, sample_data):
    if request.param == "sample":
        return str(sample_data / "sf0.1")
    return request.getfixturevalue(request.param)


def get_values_near_quantile(values, quantile, rank_error):
    low, high = (
        ceil((Fraction(quantile) + sign * Fraction(rank_error)) * len(values))
        for sign in (-1, 1)
    )
    return sorted(values)[low - 1 : high]


def test_approx_medians_are_within_one_percent_rank_error(spark, source):
    estimates = collect_by_key(
        segments.approx_sender_segment(spark, source), "company_id"
    )
    exact_rows = query_duckdb_rows(
        source,
        """SELECT * FROM int_sender_segment LEFT JOIN (
            SELECT company_id, list(gifts_in_batch) AS sizes FROM batch_sizes GROUP BY ALL
        ) USING (company_id)""",
    )
    assert len(estimates) == len(exact_rows)
    for company in exact_rows:
        row = estimates[company["company_id"]]
        assert row["median_gifts_per_batch"] in get_values_near_quantile(
            company["sizes"] or [None], "0.5", "0.01"
        )
        assert row["total_gifts_sent"] == company["total_gifts_sent"]
        assert row["acceptance_rate"] == company["acceptance_rate"]
        if row["median_gifts_per_batch"] == company["median_gifts_per_batch"]:
            assert row["sender_segment"] == company["sender_segment"]


def test_approx_accept_time_quantiles_are_within_half_percent_rank_error(spark, source):
    rows = records(acceptance.approx_accept_time_quantiles(spark, source))
    estimates = {(row["sent_month"], row["sender_segment"]): row for row in rows}
    exact_rows = query_duckdb_rows(
        source,
        """SELECT date_trunc('month', sent_at)::DATE AS sent_month, sender_segment,
            list(date_sub('second', sent_at, accepted_at)) AS waits
        FROM labelled_gifts
        WHERE is_booked AND sent_at IS NOT NULL AND accepted_at != '2025-12-31 23:59:59'
        GROUP BY ALL""",
    )
    assert len(rows) == len(exact_rows)
    for cohort in exact_rows:
        row = estimates[cohort["sent_month"], cohort["sender_segment"]]
        assert row["gifts_accepted"] == len(cohort["waits"])
        for percentile in (50, 90, 99):
            assert row[f"p{percentile}_seconds"] in get_values_near_quantile(
                cohort["waits"], f"0.{percentile}", "0.005"
            )


def test_approx_reach_is_within_five_percent(spark, source):
    rows = records(recipients.approx_active_reach(spark, source))
    estimates = {
        (row["grain"], row["period_start"], row["sender_segment"]): row for row in rows
    }
    exact_rows = query_duckdb_rows(
        source,
        """SELECT grain, date_trunc(grain, sent_at)::DATE AS period_start, sender_segment,
            count(*) AS gift_count, count(DISTINCT sender_user_id) AS active_senders,
            count(DISTINCT recipient) AS recipients
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM labelled_gifts)
        WHERE sent_at IS NOT NULL
        GROUP BY ALL""",
    )
    assert len(rows) == len(exact_rows)
    for period in exact_rows:
        row = estimates[
            period["grain"], period["period_start"], period["sender_segment"]
        ]
        assert row["gift_count"] == period["gift_count"]
        for name in ("active_senders", "recipients"):
            assert abs(row[name] - period[name]) <= (
                period[name] and max(2, 0.05 * period[name])
            )


def build_synthetic_dropoff_report(spark, export_dir, effects):
    """Run the drop-off report on synthetic gifts and return its rows keyed by signal.

    `effects` maps each signal to its added drop-off probability and added hours to accept.
    """
    exports = ExportBuilder()
    rng = random.Random(5)
    sent_at = datetime(2025, 3, 1)
    exports.sender(1)
    for product_id, is_swag in enumerate(["false", "true"]):
        exports.add("products", product_id=product_id, is_swag=is_swag)
    for _ in range(12_000):
        is_international, is_collection, opened_late = (
            rng.random() < 0.5 for _ in range(3)
        )
        is_branded = rng.random() < (0.8 if is_international else 0.2)
        signal_flags = dict(
            zip(
                dropoff_causes.SIGNALS,
                (is_international, is_branded, is_collection, opened_late),
            )
        )
        extra_dropoff, extra_hours = (
            sum(effect[i] * signal_flags[signal] for signal, effect in effects.items())
            for i in (0, 1)
        )
        batch_id = exports.batch(1)
        opened_at = sent_at + timedelta(days=3 * opened_late)
        gift_type = "collection" if is_collection else "specific_gift"
        exports.rows["gift_batches"][-1].update(
            is_international=str(is_international), gift_type=gift_type
        )
        accepted_at = opened_at + timedelta(hours=rng.uniform(1, 60) + extra_hours)
        exports.gift(
            batch_id,
            str(sent_at),
            product_id=int(is_branded),
            opened_at=str(opened_at),
            accepted_at=(
                str(accepted_at) if rng.random() > 0.1 + extra_dropoff else None
            ),
        )
    report = collect_by_key(
        dropoff_causes.open_dropoff_causes(spark, exports.write(export_dir)), "signal"
    )
    assert sum(row["dropoff_share"] for row in report.values()) == pytest.approx(1)
    assert report[None]["cause"] == "unexplained"
    return report


def test_dropoff_is_attributed_to_true_causes_not_correlated_signal(spark, tmp_path):
    # Branded products have no effect on drop-off but are correlated with international shipping.
    effects = {
        "foreign_address": (0.3, 30),
        "needs_choosing": (0.1, 10),
        "opened_after_two_days": (0.2, 0),
    }
    report = build_synthetic_dropoff_report(spark, tmp_path, effects)
    for signal, (extra_dropoff, extra_hours) in effects.items():
        assert report[signal]["evidence"] == "dropoff_and_timing"
        assert report[signal]["extra_dropoff_share"] == pytest.approx(
            extra_dropoff, abs=0.03
        )
        assert report[signal]["extra_hours_to_accept"] == pytest.approx(
            extra_hours, abs=2
        )
        assert report[signal]["cause_share"] == pytest.approx(
            extra_dropoff / 2 / 0.4, abs=0.05
        )
    assert report["needs_customizing"]["dropoff_share"] == 0
    assert report[None]["dropoff_share"] == pytest.approx(0.25, abs=0.05)


def test_attribution_requires_both_dropoff_and_timing_evidence(spark, tmp_path):
    effects = {"foreign_address": (0.3, 0), "needs_choosing": (0, 20)}
    report = build_synthetic_dropoff_report(spark, tmp_path, effects)
    assert [report[signal]["evidence"] for signal in effects] == [
        "dropoff_only",
        "timing_only",
    ]
    assert report[None]["dropoff_share"] == 1


def test_trend_score_stays_near_neutral_for_small_samples(spark, tmp_path):
    exports = ExportBuilder()
    for company_id, gift_count in ((1, 2), (2, 500)):
        exports.sender(company_id)
        exports.batch(
            company_id, gifts=gift_count, accepted=gift_count, on="2025-03-01"
        )
        exports.batch(company_id, gifts=gift_count, on="2025-04-01")
    rows_by_company = collect_by_key(
        health_score.company_health_score(spark, exports.write(tmp_path)), "company_id"
    )
    assert (
        rows_by_company[2]["trend_score"] < 0.05
        and 0.45 < rows_by_company[1]["trend_score"] < 0.5
    )


def test_each_weak_component_lowers_health_score_and_is_reported(spark):
    health_df = spark.sql(
        """SELECT *, 'targeted' AS sender_segment, 5000 AS matured_sent FROM VALUES
            (1, 900000, 7D, 3, 0.02D, 0.02D),
            (2, -500, 7D, 3, 0.02D, 0.02D),
            (3, 900000, 7D, 200, 0.02D, 0.02D),
            (4, 900000, 7D, 3, 0.9D, 0.02D),
            (5, 900000, 7D, 3, 0.02D, -0.1D),
            (6, 0, NULL, NULL, NULL, NULL)
        t (company_id, ltv_cents, median_gap_days, days_since_last_send, swap_rate,
            acceptance_trend)"""
    )
    rows_by_company = collect_by_key(
        health_score.score_health(health_df, health_score.Scorecard()), "company_id"
    )
    weakest_parts = [
        rows_by_company[company_id]["weakest_part"] for company_id in (2, 3, 4, 5)
    ]
    assert weakest_parts == ["value", "cadence", "swap", "trend"]
    assert (rows_by_company[1]["health_band"], rows_by_company[1]["renewal_rank"]) == (
        "healthy",
        6,
    )
    assert (rows_by_company[6]["health_band"], rows_by_company[6]["renewal_rank"]) == (
        "at_risk",
        1,
    )
    assert rows_by_company[6]["health_score"] == pytest.approx(35)


def test_every_company_with_gifts_has_score_and_unique_rank(spark, awkward):
    rows_by_rank = collect_by_key(
        health_score.company_health_score(spark, awkward), "renewal_rank"
    )
    assert len(rows_by_rank) == len(
        query_duckdb_rows(awkward, "SELECT * FROM fct_company_health")
    )
    scores = [
        rows_by_rank[rank]["health_score"] for rank in range(1, len(rows_by_rank) + 1)
    ]
    assert scores == sorted(scores) and 0 <= scores[0] <= scores[-1] <= 100
