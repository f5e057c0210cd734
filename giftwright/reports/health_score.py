"""Company health scores and renewal prioritization.

The score is a weighted mean of four components, each from 0 (poor) to 1 (good). Components are
scored against fixed benchmarks rather than other companies, so a score depends only on the
company's own metrics and is comparable from month to month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    tanh,
    when,
)

from giftwright.functions.arithmetic import cents_to_dollars
from giftwright.operators.ordering import with_running_totals
from giftwright.plans.models import Models
from giftwright.reports.companies import compute_health_metrics
from giftwright.settings import Settings

# Default for a component that cannot be computed, so missing data is not rewarded or penalized.
NEUTRAL_SCORE = 0.5


@dataclass(frozen=True)
class Scorecard:
    """Component weights, benchmarks at which a component scores 0.5, and health band thresholds."""

    value_weight: float = 0.30
    cadence_weight: float = 0.40
    swap_weight: float = 0.10
    trend_weight: float = 0.20

    typical_value_usd: float = 2000
    typical_gap_days: float = 60
    overdue_gaps: float = 2
    typical_swap_rate: float = 0.20
    strong_trend: float = 0.03
    # Matured gift count at which the trend gets half weight; smaller samples get less.
    trend_gifts: float = 100

    at_risk_below: float = 40
    healthy_from: float = 55


def company_health_score(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    scorecard: Scorecard = Scorecard(),
) -> DataFrame:
    """Combine value, cadence, swap rate and acceptance trend into a score to prioritize renewals."""
    models = Models.open(spark, source, settings)
    volume = F.sum("matured_sent")
    health = compute_health_metrics(
        models.gifts, models.context, models.settings, matured_sent=volume
    )
    return score_health(health, scorecard)


def score_health(health: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute component scores, a 0-100 ``health_score``, its band and the ``weakest_part``.

    ``renewal_rank`` puts the least healthy company first. ``value_at_risk_usd`` is lifetime value
    times ``1 - health_score / 100``, for teams that prefer to prioritize by financial exposure.
    """
    ltv_usd = greatest(cents_to_dollars("ltv_cents"), lit(0.0))
    shrinkage_factor = col("matured_sent") / (
        col("matured_sent") + scorecard.trend_gifts
    )
    trend = shrinkage_factor * tanh(col("acceptance_trend") / scorecard.strong_trend)
    components = {
        "value": (
            scorecard.value_weight,
            ltv_usd / (ltv_usd + scorecard.typical_value_usd),
        ),
        "cadence": (scorecard.cadence_weight, _cadence_score(scorecard)),
        "swap": (
            scorecard.swap_weight,
            _exponential_decay(col("swap_rate"), scorecard.typical_swap_rate),
        ),
        "trend": (scorecard.trend_weight, (1 + trend) / 2),
    }
    component_scores = {
        f"{name}_score": coalesce(score, lit(NEUTRAL_SCORE))
        for name, (_, score) in components.items()
    }
    weighted_sum = sum(
        weight * col(f"{name}_score") for name, (weight, _) in components.items()
    )
    weakest = least(
        *(
            struct(col(f"{n}_score").alias("score"), lit(n).alias("part"))
            for n in components
        )
    )
    score = col("health_score")
    scored = (
        health.withColumns(component_scores)
        .withColumn(
            "health_score",
            100 * weighted_sum / sum(weight for weight, _ in components.values()),
        )
        .select(
            "company_id",
            "sender_segment",
            *component_scores,
            "health_score",
            when(score < scorecard.at_risk_below, "at_risk")
            .when(score < scorecard.healthy_from, "watch")
            .otherwise("healthy")
            .alias("health_band"),
            weakest["part"].alias("weakest_part"),
            (ltv_usd * (1 - score / 100)).alias("value_at_risk_usd"),
        )
    )
    ranked = with_running_totals(
        scored, [], ["health_score", "company_id"], {"renewal_rank": lit(1)}
    )
    return ranked.drop("renewal_rank_overall")


def _cadence_score(scorecard: Scorecard) -> Column:
    """Score send frequency, decaying once inactivity exceeds the company's median send gap.

    The grace period is at least a week, so that daily senders are not penalized for a holiday.
    """
    median_gap = coalesce("median_gap_days", lit(scorecard.typical_gap_days))
    grace_days = greatest(median_gap, lit(7))
    inactive_days = col("days_since_last_send")
    gaps_overdue = when(inactive_days <= grace_days, 0).otherwise(
        inactive_days / grace_days - 1
    )
    return _exponential_decay(
        median_gap, scorecard.typical_gap_days
    ) * _exponential_decay(gaps_overdue, scorecard.overdue_gaps)


def _exponential_decay(value: Column, half_life: float) -> Column:
    return F.pow(0.5, value / half_life)
