"""Predict lapse (churn) risk: the probability that a company sends no gifts in a quarter.

Point-in-time features are built for each company at the start of every quarter after its first
gift. A logistic regression is trained on past quarters' outcomes and scores the as-of quarter.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
)

from giftwright.functions.arithmetic import sum_or_zero
from giftwright.functions.times import calendar_months_between, period_start
from giftwright.learning.linear import (
    fit_logistic,
    report_metrics,
    create_single_row_df,
)
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import aggregate
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Warehouse

MODEL_NAME = "lapse_model"

FEATURES = {
    "log_silence": "ln(datediff(quarter_start, last_sent_date))",
    "log_tenure": "ln(datediff(quarter_start, first_sent_date))",
    "log_send_days": "ln(send_days)",
    "log_recent_days": "ln(1 + recent_days)",
    "log_missed_sends": """ln(1 + datediff(quarter_start, last_sent_date) * send_days
        / (30 + datediff(last_sent_date, first_sent_date)))""",
    "before_peak_season": "int(quarter(quarter_start) = 4)",
    "after_peak_season": "int(quarter(quarter_start) = 1)",
}


def company_lapse_risk(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Predict which companies will send nothing in the as-of quarter, for outreach before renewal.

    The model and its quarter-to-date ROC AUC are written to the warehouse.
    """
    models = Models.open(spark, source, settings)
    warehouse = Warehouse(spark, destination)
    features = materialize(
        build_lapse_features(models.gifts, models.context, models.settings.as_of)
    )
    model = fit_logistic(features.filter("quarters_back > 0"), FEATURES, "lapsed")
    warehouse.replace(MODEL_NAME, model.to_table(spark))
    scored = features.filter("quarters_back = 0").select(
        "company_id",
        "last_sent_date",
        "send_days",
        "lapsed",
        model.probability().alias("lapse_probability"),
    )
    report_metrics(
        warehouse,
        MODEL_NAME,
        create_single_row_df(spark, {"area_under_roc": _compute_roc_auc(scored)}),
    )
    return scored


def build_lapse_features(
    gifts: DataFrame, context: DimensionContext, as_of: date
) -> DataFrame:
    """Build features and the ``lapsed`` label per company and quarter after its first gift."""
    daily_activity = context.totals(
        gifts.withColumn("sent_date", to_date("sent_at")),
        ["company_id", "sent_date"],
        gifts=count("*"),
    ).filter("company_id IS NOT NULL AND sent_date IS NOT NULL")
    quarterly_activity = aggregate(
        daily_activity.withColumn("sent_quarter", period_start("sent_date", "quarter")),
        ["company_id", "sent_quarter"],
        days=count("*"),
        first_day=F.min("sent_date"),
        last_day=F.max("sent_date"),
    )
    as_of_quarter = period_start(lit(as_of), "quarter")
    age_in_quarters = (calendar_months_between("sent_quarter", as_of_quarter) / 3).cast(
        "int"
    )
    activity_by_snapshot = (
        quarterly_activity.filter(age_in_quarters >= 0)
        .withColumn("quarters_back", explode(sequence(lit(0), age_in_quarters)))
        .withColumn(
            "quarter_start", add_months(as_of_quarter, -3 * col("quarters_back"))
        )
    )
    is_past = col("sent_quarter") < col("quarter_start")
    snapshots = aggregate(
        activity_by_snapshot,
        ["company_id", "quarters_back", "quarter_start"],
        first_sent_date=F.min("first_day"),
        last_sent_date=F.max(when(is_past, col("last_day"))),
        send_days=sum_or_zero("days", is_past),
        recent_days=sum_or_zero(
            "days", expr("sent_quarter = add_months(quarter_start, -3)")
        ),
        lapsed=bool_and(is_past),
    )
    return snapshots.filter("send_days > 0").withColumns(
        {name: expr(sql) for name, sql in FEATURES.items()}
    )


def _compute_roc_auc(scored: DataFrame) -> float | None:
    if scored.select("lapsed").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="lapse_probability", numBins=0
    )
    return evaluator.evaluate(scored.withColumn("label", col("lapsed").cast("double")))
