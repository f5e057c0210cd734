"""Predict at send time the probability that a gift will be accepted.

Uses logistic regression on the company's acceptance history and on batch and product features.
This allows a recent cohort to be evaluated before it has matured.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, to_date

from giftwright.functions.lifecycle import is_matured, has_valid_lifecycle
from giftwright.functions.times import start_of_day
from giftwright.learning.linear import LinearModel, fit_logistic, report_metrics
from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import aggregate
from giftwright.operators.joins import lookup
from giftwright.operators.salting import find_keys_to_salt, salted_lookup
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize, scratch_scope
from giftwright.sources.warehouse import Warehouse

MODEL_NAME = "acceptance_model"
ACCEPTANCE_HISTORY_TABLE = "acceptance_track_records"
SCORING_START_DATE = date(2025, 10, 1)

# The acceptance history excludes the gift's own batch to avoid target leakage. Smoothing with two
# pseudo-counts per outcome gives an unseen company even odds.
FEATURES = {
    "track_record": """ln((2 + coalesce(company_accepted - own_accepted, 0))
        / (2 + coalesce(company_declined - own_declined, 0)))""",
    "log_batch_size": "ln(batch_size)",
    "log_batch_size_if_new": """if(
        company_accepted + company_declined > own_accepted + own_declined, 0, ln(batch_size))""",
    "offers_choice": "int(gift_type <=> 'gift_of_choice')",
    "offers_collection": "int(gift_type <=> 'collection')",
    "goes_abroad": "int(is_international <=> true)",
    "is_branded": "int(is_swag <=> true)",
    "log_price": "coalesce(ln(list_price_cents), 0)",
    "price_unknown": "int(ln(list_price_cents) IS NULL)",
    "in_peak_season": "int(quarter(sent_at) = 4)",
}


def acceptance_propensity(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings | None = None,
    scored_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Train on gifts sent before ``scored_from`` and score those sent on or after it.

    Writes the model along with its log loss on the scored gifts that have matured.
    """
    models = Models.open(spark, source, settings)
    warehouse = Warehouse(spark, destination)
    with scratch_scope():
        gifts = materialize(distinct_gifts(models.gifts))
        train_propensity(gifts, models.context, warehouse, scored_from)
        predictions = score_propensity(gifts, models.context, warehouse).select(
            "gift_id",
            to_date("sent_at").alias("sent_date"),
            "was_accepted",
            is_matured(models.settings).alias("is_matured"),
            "accept_probability",
        )
        scores = warehouse.replace("acceptance_propensity", predictions)
    loss = expr("-ln(if(was_accepted, accept_probability, 1 - accept_probability))")
    metrics = aggregate(
        scores.filter("is_matured"), [], gifts=count("*"), log_loss=avg(loss)
    )
    report_metrics(warehouse, MODEL_NAME, metrics)
    return scores


def distinct_gifts(gifts: DataFrame) -> DataFrame:
    """Select the columns needed for training and scoring, and drop duplicate rows."""
    return gifts.select(
        "gift_id",
        "batch_id",
        "product_id",
        "sent_at",
        "was_accepted",
        "has_lifecycle_anomaly",
    ).distinct()


def train_propensity(
    gifts: DataFrame, context: DimensionContext, warehouse: Warehouse, cutoff: date
) -> None:
    """Train on valid gifts sent before ``cutoff`` and write the model and acceptance history."""
    batch_stats = materialize(_aggregate_batch_stats(gifts, context, cutoff))
    with warehouse.transaction({"trained_before": cutoff.isoformat()}) as transaction:
        history = aggregate(
            batch_stats,
            ["company_id"],
            company_accepted=F.sum("own_accepted"),
            company_declined=F.sum("own_declined"),
        )
        history = transaction.replace(ACCEPTANCE_HISTORY_TABLE, history)
        train_gifts = gifts.filter(
            has_valid_lifecycle() & (col("sent_at") < start_of_day(cutoff))
        )
        # Many gifts in a batch share features and label, so group them into one weighted example.
        examples = aggregate(
            _with_features(train_gifts, batch_stats, history, context),
            ["batch_id", *FEATURES, "was_accepted"],
            gifts=count("*"),
        )
        model = fit_logistic(
            materialize(examples), FEATURES, "was_accepted", col("gifts")
        )
        transaction.replace(MODEL_NAME, model.to_table(warehouse.spark))


def score_propensity(
    gifts: DataFrame, context: DimensionContext, warehouse: Warehouse
) -> DataFrame:
    """Add ``accept_probability`` to valid gifts sent since the stored model's training cutoff."""
    cutoff = date.fromisoformat(warehouse.tag(MODEL_NAME)["trained_before"])
    model = LinearModel.from_table(warehouse.read(MODEL_NAME))
    recent_gifts = gifts.filter(
        has_valid_lifecycle() & (col("sent_at") >= start_of_day(cutoff))
    )
    batch_stats = _aggregate_batch_stats(gifts, context, cutoff)
    features = _with_features(
        recent_gifts, batch_stats, warehouse.read(ACCEPTANCE_HISTORY_TABLE), context
    )
    return features.select(
        *gifts.columns, model.probability().alias("accept_probability")
    )


def _aggregate_batch_stats(
    gifts: DataFrame, context: DimensionContext, cutoff: date
) -> DataFrame:
    is_training_row = has_valid_lifecycle() & (col("sent_at") < start_of_day(cutoff))
    return context.totals(
        gifts,
        ["batch_id", "company_id", "gift_type", "is_international"],
        batch_size=count("*"),
        own_accepted=count_if(is_training_row & col("was_accepted")),
        own_declined=count_if(is_training_row & ~col("was_accepted")),
    )


def _with_features(
    gifts: DataFrame,
    batch_stats: DataFrame,
    history: DataFrame,
    context: DimensionContext,
) -> DataFrame:
    batches_with_history = lookup(batch_stats, history, "company_id")
    skewed_keys = find_keys_to_salt(gifts, batch_stats, "batch_id")
    joined = salted_lookup(gifts, batches_with_history, "batch_id", skewed_keys)
    enriched = context.attach(joined, "is_swag", "list_price_cents").fillna(
        {"batch_size": 1}
    )
    return enriched.withColumns({name: expr(sql) for name, sql in FEATURES.items()})
