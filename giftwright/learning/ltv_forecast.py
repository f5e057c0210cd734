"""Forecast each sender's 180-day lifetime value (LTV) from their first 30 days.

GMV for the first 30 days is known, so only the remainder is modelled. The target is square-root
transformed so that a few very large senders do not inflate the typical prediction.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    to_date,
    when,
)

from giftwright.functions.arithmetic import cents_to_dollars, coalesce_zero
from giftwright.functions.times import days_between
from giftwright.learning.linear import LinearModel, fit_least_squares, report_metrics
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import aggregate
from giftwright.operators.sender_value import (
    early_value,
    sent_within,
    window_is_complete,
)
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Warehouse

MODEL_NAME = "sender_value_model"
SCORING_START_DATE = date(2025, 3, 1)
OBSERVATION_WINDOW_DAYS = 30

FEATURES = {
    "root_first_value": "sqrt(greatest(gmv_first_30d_usd, 0))",
    "log_first_gifts": "ln(1 + first_gifts)",
    "came_back": "int(coalesce(last_send_day, 0) >= 7)",
    "log_employees": "coalesce(ln(employee_count), 0)",
    "employees_unknown": "int(ln(employee_count) IS NULL)",
    "on_pro_plan": "int(plan_type <=> 'pro')",
    "on_team_plan": "int(plan_type <=> 'team')",
    "peak_months_ahead": """size(filter(sequence(1, 5),
        ahead -> quarter(add_months(date_add(first_active_at, 15), ahead)) = 4))""",
}


def sender_ltv_forecast(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings | None = None,
    scored_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Train an LTV model on senders first active before ``scored_from`` and score newer senders.

    Senders are scored once they have 30 days of history. The model is written to the warehouse,
    along with its mean absolute error on scored senders whose actual LTV is known.
    """
    models = Models.open(spark, source, settings)
    warehouse = Warehouse(spark, destination)
    senders = materialize(
        build_sender_features(models.gifts, models.context, models.settings)
    )
    first_active = to_date("first_active_at")
    model = fit_remaining_ltv(senders.filter(first_active < scored_from))
    warehouse.replace(MODEL_NAME, model.to_table(spark))

    scored_through = models.settings.as_of - timedelta(days=OBSERVATION_WINDOW_DAYS)
    scored = predict_ltv(
        senders.filter(first_active.between(scored_from, scored_through)), model
    )
    error = F.abs(col("predicted_180d_usd") - col("gmv_first_180d_usd"))
    metrics = aggregate(
        scored, [], senders=count(error), mean_absolute_error_usd=avg(error)
    )
    report_metrics(warehouse, MODEL_NAME, metrics)
    return scored


def build_sender_features(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Build one row per sender with the features and the actual 180-day LTV, if known."""
    enriched_gifts = context.attach(gifts, "sender_user_id", "first_active_at")
    is_observed = sent_within(OBSERVATION_WINDOW_DAYS)
    senders = context.totals(
        enriched_gifts.filter("first_active_at IS NOT NULL"),
        ["sender_user_id", "first_active_at", "plan_type", "employee_count"],
        gmv_first_30d_usd=cents_to_dollars(
            coalesce_zero(early_value(OBSERVATION_WINDOW_DAYS))
        ),
        first_gifts=count_if(is_observed),
        last_send_day=F.max(
            when(is_observed, days_between("first_active_at", "sent_at"))
        ),
        window_usd=cents_to_dollars(early_value(settings.value_window_days)),
    )
    actual_ltv = when(window_is_complete(settings), col("window_usd"))
    features = {name: expr(sql) for name, sql in FEATURES.items()}
    return senders.withColumns({"gmv_first_180d_usd": actual_ltv, **features})


def fit_remaining_ltv(senders: DataFrame) -> LinearModel:
    """Fit the square root of LTV after day 30, using senders whose 180-day LTV is known."""
    sqrt_remaining_ltv = expr(
        "sqrt(greatest(gmv_first_180d_usd - gmv_first_30d_usd, 0))"
    )
    train_df = senders.filter("gmv_first_180d_usd IS NOT NULL")
    return fit_least_squares(
        train_df.withColumn("target", sqrt_remaining_ltv), FEATURES, "target"
    )


def predict_ltv(senders: DataFrame, model: LinearModel) -> DataFrame:
    """Predict 180-day LTV from sender features. It is never below the first 30 days' GMV."""
    remainder = F.pow(greatest(model.score(), lit(0.0)), 2)
    return senders.select(
        "sender_user_id",
        "first_active_at",
        "gmv_first_30d_usd",
        "gmv_first_180d_usd",
        greatest(col("gmv_first_30d_usd") + remainder, lit(0.0)).alias(
            "predicted_180d_usd"
        ),
    )
