"""Forecast each company's Q4 GMV from the first nine months of the year.

The model regresses last year's Q4 GMV on last year's nine-month run rate, which captures the
seasonal peak, and is then applied to the current year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from giftwright.functions.arithmetic import sum_or_zero
from giftwright.functions.lifecycle import is_pending
from giftwright.functions.times import calendar_months_between
from giftwright.learning.linear import LinearModel, fit_least_squares, report_metrics
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import aggregate
from giftwright.operators.marts import filter_booked_gifts
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Warehouse

MODEL_NAME = "q4_gmv_model"
HISTORY_MONTHS = 9
# Per-quarter features are too noisy to improve on the nine-month run rate on held-out data.
FEATURES = ("quarterly_pace",)
# Errors grow with company size, so sample weights are inversely proportional to the run rate plus
# this many cents. This prevents a single large account from dominating the fit.
WEIGHT_FLOOR_CENTS = 25_000
# Fallback when there is no prior Q4 to train on: carry the run rate forward.
BASELINE_MODEL = LinearModel(weights={"quarterly_pace": 1.0})


def q4_gmv_forecast(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Forecast Q4 GMV per company for the as-of year, using data available on 1 October.

    Writes the forecasts along with error metrics for the model and for a repeat-Q3 baseline.
    """
    models = Models.open(spark, source, settings)
    warehouse = Warehouse(spark, destination)
    monthly_gmv = materialize(
        aggregate_monthly_gmv(models.gifts, models.context, models.settings)
    )
    model = fit_peak_model(build_pre_peak_features(monthly_gmv, years_back=1))
    forecast = build_pre_peak_features(monthly_gmv, years_back=0).select(
        "company_id",
        "q3_cents",
        "actual_q4_cents",
        greatest(model.score(), lit(0.0)).alias("forecast_q4_cents"),
    )
    with warehouse.transaction() as transaction:
        transaction.replace(MODEL_NAME, model.to_table(spark))
        stored_forecast = transaction.replace("q4_gmv_forecast", forecast)
    metrics = stored_forecast.selectExpr(
        "sqrt(avg(pow(forecast_q4_cents - actual_q4_cents, 2))) AS rms_error_cents",
        "sqrt(avg(pow(q3_cents - actual_q4_cents, 2))) AS rms_error_of_q3_cents",
        "try_divide(sum(forecast_q4_cents), sum(actual_q4_cents)) AS forecast_to_actual",
    )
    report_metrics(warehouse, MODEL_NAME, metrics)
    return stored_forecast


def aggregate_monthly_gmv(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Sum non-pending GMV in cents by company and ``month`` offset from the as-of October."""
    q4_start = lit(date(settings.as_of.year, 10, 1))
    booked_gifts = filter_booked_gifts(gifts).filter(~is_pending("accepted", settings))
    return context.totals(
        booked_gifts.withColumn(
            "month", calendar_months_between(q4_start, "accepted_date")
        ),
        ["company_id", "month"],
        cents=sum_or_zero("final_amount_cents"),
    ).filter("company_id IS NOT NULL")


def build_pre_peak_features(monthly_gmv: DataFrame, years_back: int) -> DataFrame:
    """Build features and the Q4 label for each company seen before October of the given year."""
    month_offset = col("month") + 12 * years_back
    companies = aggregate(
        monthly_gmv,
        ["company_id"],
        months_known=-F.min(month_offset),
        history_cents=sum_or_zero("cents", month_offset.between(-HISTORY_MONTHS, -1)),
        q3_cents=sum_or_zero("cents", month_offset.between(-3, -1)),
        actual_q4_cents=sum_or_zero("cents", month_offset.between(0, 2)),
    )
    # Average over at least three months so that a new account's first order is not tripled.
    window_months = expr(f"least(greatest(months_known, 3), {HISTORY_MONTHS})")
    run_rate = 3 * col("history_cents") / window_months
    return companies.filter("months_known > 0").withColumn("quarterly_pace", run_rate)


def fit_peak_model(training_data: DataFrame) -> LinearModel:
    """Fit a completed year's Q4 GMV by weighted least squares, falling back to the baseline."""
    sample_weight = WEIGHT_FLOOR_CENTS / (F.abs("quarterly_pace") + WEIGHT_FLOOR_CENTS)
    model = fit_least_squares(training_data, FEATURES, "actual_q4_cents", sample_weight)
    return model if model.weights else BASELINE_MODEL
