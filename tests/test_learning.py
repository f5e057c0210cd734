"""Test that fitted models beat simple baselines on held-out data without temporal leakage."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from giftwright import Models
from giftwright.learning import (
    clusters,
    lapse_risk,
    ltv_forecast,
    peak_forecast,
    propensity,
    seasonality,
)
from giftwright.learning.linear import LinearModel, fit_logistic
from tests.comparing import collect_by_key, records, query_duckdb_rows
from tests.exports import ExportBuilder

PREDICTORS = {
    propensity.acceptance_propensity: ("gift_id", "accept_probability"),
    ltv_forecast.sender_ltv_forecast: ("sender_user_id", "predicted_180d_usd"),
    peak_forecast.q4_gmv_forecast: ("company_id", "forecast_q4_cents"),
    lapse_risk.company_lapse_risk: ("company_id", "lapse_probability"),
}


@pytest.fixture
def large(sample_data):
    return str(sample_data / "sf0.1")


def assert_non_prediction_columns_match(rows, source, query):
    """Assert that the non-prediction columns match the DuckDB query result."""
    expected = query_duckdb_rows(source, query)
    assert len(rows) == len(expected)
    actual = {tuple(row[name] for name in expected[0]) for row in rows}
    assert actual == {tuple(row.values()) for row in expected}


def test_propensity_beats_mean_rate_baseline(spark, large, warehouse):
    rows = records(propensity.acceptance_propensity(spark, large, warehouse.root))
    valid = "(SELECT DISTINCT * FROM judged_gifts WHERE NOT has_lifecycle_anomaly)"
    query = f"SELECT gift_id, sent_date, was_accepted, is_matured FROM {valid}"
    assert_non_prediction_columns_match(
        rows, large, f"{query} WHERE sent_date >= '2025-10-01'"
    )
    [baseline] = query_duckdb_rows(
        large,
        f"SELECT avg(was_accepted::INT) AS rate FROM {valid} WHERE sent_date < '2025-10-01'",
    )

    def log_loss(prob):
        matured = (row for row in rows if row["is_matured"])
        return -fmean(
            math.log(prob(r) if r["was_accepted"] else 1 - prob(r)) for r in matured
        )

    loss = log_loss(lambda row: row["accept_probability"])
    assert loss < 0.85 * log_loss(lambda row: baseline["rate"])
    assert warehouse.read("acceptance_model_quality").first().log_loss == pytest.approx(
        loss
    )

    models = Models.open(spark, large)
    deduplicated_df = propensity.distinct_gifts(models.gifts)
    rescored_df = propensity.score_propensity(
        deduplicated_df, models.context, warehouse
    )
    assert dict(
        rescored_df.select("gift_id", "accept_probability").collect()
    ) == pytest.approx({row["gift_id"]: row["accept_probability"] for row in rows})


def test_ltv_forecast_beats_mean_baseline(spark, large, warehouse):
    rows = records(ltv_forecast.sender_ltv_forecast(spark, large, warehouse.root))
    assert_non_prediction_columns_match(
        rows,
        large,
        """SELECT sender_user_id, first_active_at, gmv_first_180d_usd,
            coalesce(sum(worth) FILTER (sent_at < first_active_at + INTERVAL 720 HOUR), 0) / 100
                AS gmv_first_30d_usd
        FROM valued_gifts JOIN fct_sender_ltv USING (sender_user_id, first_active_at)
        WHERE first_active_at::DATE BETWEEN '2025-03-01' AND '2025-12-01'
        GROUP BY ALL""",
    )
    [baseline] = query_duckdb_rows(
        large,
        """SELECT avg(gmv_first_180d_usd) AS usd FROM fct_sender_ltv
        WHERE first_active_at < '2025-03-01'""",
    )
    labeled = [row for row in rows if row["gmv_first_180d_usd"] is not None]
    mae = fmean(
        abs(row["predicted_180d_usd"] - row["gmv_first_180d_usd"]) for row in labeled
    )
    assert mae < 0.85 * fmean(
        abs(baseline["usd"] - row["gmv_first_180d_usd"]) for row in labeled
    )
    metrics = warehouse.read("sender_value_model_quality").first()
    assert metrics == (len(labeled), pytest.approx(mae))


def test_q4_forecast_beats_naive_q3_baseline(spark, large, warehouse):
    rows = records(peak_forecast.q4_gmv_forecast(spark, large, warehouse.root))
    assert_non_prediction_columns_match(
        rows,
        large,
        """SELECT company_id,
            sum(if(date_trunc('quarter', accepted_at) = '2025-07-01', cents, 0)) AS q3_cents,
            sum(if(date_trunc('quarter', accepted_at) = '2025-10-01', cents, 0)) AS actual_q4_cents
        FROM judged_gifts
        WHERE is_booked AND company_id IS NOT NULL AND accepted_at != '2025-12-31 23:59:59'
        GROUP BY ALL HAVING min(accepted_at) < '2025-10-01'""",
    )
    actual, q3, forecast = (
        np.array([row[name] for row in rows], dtype=float)
        for name in ("actual_q4_cents", "q3_cents", "forecast_q4_cents")
    )
    mse = np.mean((forecast - actual) ** 2)
    assert mse < 0.85 * np.mean((q3 - actual) ** 2)
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.15)
    metrics = warehouse.read("q4_gmv_model_quality").first()
    assert metrics.rms_error_cents == pytest.approx(math.sqrt(mse))


def test_lapse_risk_ranks_lapsed_companies_first(spark, large, warehouse):
    rows = records(lapse_risk.company_lapse_risk(spark, large, warehouse.root))
    assert_non_prediction_columns_match(
        rows,
        large,
        """SELECT company_id, max(sent_date) FILTER (sent_date < '2025-10-01') AS last_sent_date,
            count(DISTINCT sent_date) FILTER (sent_date < '2025-10-01') AS send_days,
            NOT bool_or(sent_date BETWEEN '2025-10-01' AND '2025-12-31') AS lapsed
        FROM judged_gifts WHERE company_id IS NOT NULL GROUP BY company_id HAVING send_days > 0""",
    )
    lapsed_scores, active_scores = (
        np.array([row["lapse_probability"] for row in rows if row["lapsed"] == label])
        for label in (True, False)
    )
    auc = (1 + np.sign(lapsed_scores[:, None] - active_scores).mean()) / 2
    assert auc > 0.72
    assert warehouse.read(
        "lapse_model_quality"
    ).first().area_under_roc == pytest.approx(auc)


def test_lapse_features_cover_every_prior_quarter(spark, tmp_path):
    exports = ExportBuilder()
    exports.sender(1)
    for day in ("2021-11-15", "2022-05-01"):
        exports.batch(1, gifts=1, on=day)
    models = Models.open(spark, exports.write(tmp_path))
    features = lapse_risk.build_lapse_features(
        models.gifts, models.context, models.settings.as_of
    )
    labels = {
        lag: row["lapsed"]
        for lag, row in collect_by_key(features, "quarters_back").items()
    }
    assert labels == {lag: lag != 14 for lag in range(16)}


@pytest.mark.parametrize("job", PREDICTORS)
def test_predictions_have_no_temporal_leakage(spark, awkward, tmp_path, job):
    future_gifts = query_duckdb_rows(
        awkward,
        """SELECT gift_id FROM valued_gifts
        WHERE sent_date BETWEEN '2025-10-10' AND '2025-12-31'
            AND sent_at >= first_active_at + INTERVAL 30 DAY""",
    )
    future_ids = {row["gift_id"] for row in future_gifts}
    modified_exports = ExportBuilder.read(awkward)
    for gift in modified_exports.rows["gifts"]:
        if gift["gift_id"] in future_ids:
            gift.update(
                dict.fromkeys(["sent_at", "opened_at", "accepted_at"], "2026-11-01")
            )
            gift["final_amount_cents"] = "99999"

    key_col, prediction_col = PREDICTORS[job]
    original, modified = (
        dict(job(spark, source).select(key_col, prediction_col).collect())
        for source in (awkward, modified_exports.write(tmp_path))
    )
    assert future_ids and original
    assert all(0 <= value < math.inf for value in original.values())
    assert {key: modified[key] for key in original} == pytest.approx(original, rel=1e-6)


@pytest.mark.parametrize(
    "job",
    [
        *PREDICTORS,
        clusters.company_behaviour_clusters,
        seasonality.seasonal_adjusted_acceptance,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_logistic_regression_handles_single_class(spark):
    train_df = spark.range(5).selectExpr("id AS x", "true AS won")
    model = LinearModel.from_table(fit_logistic(train_df, ["x"], "won").to_table(spark))
    assert all(
        0.5 < row[0] < 1 for row in train_df.select(model.probability()).collect()
    )


def test_companies_are_assigned_to_nearest_centroid(spark, large, warehouse):
    rows = records(clusters.company_behaviour_clusters(spark, large, warehouse.root))
    assert_non_prediction_columns_match(
        rows,
        large,
        """SELECT * FROM int_sender_segment
        WHERE company_id IS NOT NULL AND total_gifts_sent >= 100 AND acceptance_rate IS NOT NULL""",
    )
    volume, batch_size, rate, assignments = (
        np.array([row[name] for row in rows])
        for name in (
            "total_gifts_sent",
            "median_gifts_per_batch",
            "acceptance_rate",
            "cluster_id",
        )
    )
    points = np.column_stack([np.log(volume), np.log(batch_size), rate])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == assignments) >= 0.99
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    stored_df = (
        warehouse.read("cluster_means").sort("cluster_id").select(*clusters.FEATURES)
    )
    assert np.array(stored_df.collect()) == pytest.approx(centroids)


def test_identical_companies_collapse_into_fewer_clusters(spark, tmp_path):
    exports = ExportBuilder()
    for company_id, accepted in enumerate([90, 10, 90, 10, 50]):
        exports.sender(company_id)
        exports.batch(company_id, gifts=100, accepted=accepted)
    source = exports.write(tmp_path)
    actual = collect_by_key(
        clusters.company_behaviour_clusters(spark, source), "company_id"
    )
    assert [actual[company_id]["cluster_id"] for company_id in range(5)] == [
        2,
        0,
        2,
        0,
        1,
    ]


def assert_acceptance_calibrated(rows):
    for key in ("company_id", "month_of_year"):
        fitted = defaultdict(float)
        observed = defaultdict(int)
        for row in rows:
            fitted[row[key]] += (
                row["gifts_sent"] * row["adjusted_rate"] * row["season_factor"]
            )
            observed[row[key]] += row["gifts_accepted"]
        assert fitted == pytest.approx(observed, rel=1e-7)
    factors, weights = (
        [row[name] for row in rows] for name in ("season_factor", "gifts_sent")
    )
    assert fmean(factors, weights) == pytest.approx(1)


def test_seasonal_factors_reproduce_company_and_month_totals(spark, awkward):
    rows = records(seasonality.seasonal_adjusted_acceptance(spark, awkward))
    assert_acceptance_calibrated(rows)
    assert_non_prediction_columns_match(
        rows,
        awkward,
        """SELECT company_id, month(sent_at) AS month_of_year, count(*) AS gifts_sent,
            count(accepted_at) AS gifts_accepted
        FROM judged_gifts WHERE is_matured AND company_id IS NOT NULL GROUP BY ALL""",
    )


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param(
            [(1, 1, 5, 0), (1, 2, 5, 3), (2, 1, 5, 2)], id="fits only in the limit"
        ),
        pytest.param(
            [(1, 1, 5, 1), (2, 2, 9, 9), (2, 3, 4, 0), (3, 4, 2, 0)], id="unconnected"
        ),
        pytest.param([(1, 1, 5, 0), (2, 2, 5, 0)], id="nothing accepted"),
    ],
)
def test_seasonal_factors_on_sparse_data(spark, tmp_path, cells):
    exports = ExportBuilder()
    for company_id in {cell[0] for cell in cells}:
        exports.sender(company_id)
    for company_id, month, sent, accepted in cells:
        exports.batch(company_id, sent, accepted, on=f"2025-{month:02}-01")
    adjusted_df = seasonality.seasonal_adjusted_acceptance(
        spark, exports.write(tmp_path)
    )
    assert_acceptance_calibrated(records(adjusted_df))
