"""Decompose acceptance into a per-company rate and a monthly seasonal factor.

The model is ``accepted ~ sent * rate[company] * factor[month]``, fitted to match the acceptance
totals of every company and month. Given the factors, each company's rate has a closed form, so only
twelve parameters need solving. Newton's method converges in a few passes over the companies, while
alternating updates of rates and factors can take thousands on sparse data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, month

from giftwright.operators.context import DimensionContext
from giftwright.operators.grouping import sum_by_group, aggregate
from giftwright.operators.marts import acceptance_counts, filter_matured_gifts
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize

MONTHS = 12
# The fit has converged once every month's fitted acceptances are within this relative error.
TOLERANCE = 1e-8
MAX_ITERATIONS = 200
# Maximum change in the natural log of any factor per step.
MAX_STEP_SIZE = 2.0


def seasonal_adjusted_acceptance(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute each company's seasonally adjusted acceptance rate."""
    models = Models.open(spark, source, settings)
    companies = materialize(
        count_by_month(models.gifts, models.context, models.settings)
    )
    return adjust_rates(companies, fit_season_factors(companies))


def count_by_month(
    gifts: DataFrame, context: DimensionContext, settings: Settings
) -> DataFrame:
    """Count matured gifts per company, as monthly ``sent`` and ``accepted`` arrays."""
    matured = filter_matured_gifts(gifts, settings).withColumn(
        "month", month("sent_date")
    )
    counts = context.totals(
        matured, ["batch_id", "company_id", "month"], **acceptance_counts()
    )

    def sum_by_month(count_col: str) -> Column:
        sums = ", ".join(
            f"sum(if(month = {m}, {count_col}, 0))" for m in range(1, MONTHS + 1)
        )
        return expr(f"array({sums})")

    return aggregate(
        counts.filter("company_id IS NOT NULL"),
        ["company_id"],
        sent=sum_by_month("gifts_sent"),
        accepted=sum_by_month("gifts_accepted"),
        all_accepted=F.sum("gifts_accepted"),
    )


def fit_season_factors(companies: DataFrame) -> np.ndarray:
    """Fit monthly factors with a gift-weighted mean of 1. A month with no acceptances gets 0."""
    sent = np.zeros(MONTHS)
    accepted = np.zeros(MONTHS)
    for row in sum_by_group(
        _explode_months(companies), ["month"], ["gifts_sent", "gifts_accepted"]
    ).collect():
        sent[row.month], accepted[row.month] = row.gifts_sent, row.gifts_accepted
    if not accepted.any():
        return np.ones(MONTHS)

    best = _evaluate_factors(companies, accepted / np.maximum(sent, 1), accepted)
    damping = 1.0
    for _ in range(MAX_ITERATIONS):
        if np.all(np.abs(best.shortfall) <= TOLERANCE * accepted):
            return best.factors * sent.sum() / (sent @ best.factors)
        trial = _evaluate_factors(
            companies, best.factors * np.exp(damping * best.step()), accepted
        )
        best, damping = (
            (trial, 1.0) if trial.misfit() < best.misfit() else (best, damping / 2)
        )
    raise RuntimeError(f"The season factors did not settle in {MAX_ITERATIONS} passes")


def adjust_rates(companies: DataFrame, factors: np.ndarray) -> DataFrame:
    """Return the adjusted rate and seasonal factor for each company and month with gifts."""
    return _explode_months(_with_rates(companies, factors)).selectExpr(
        "company_id",
        "month + 1L AS month_of_year",
        "gifts_sent",
        "gifts_accepted",
        "adjusted_rate",
        "factors[month] AS season_factor",
    )


@dataclass(frozen=True)
class _FactorEvaluation:
    """Seasonal factors, their monthly residuals, and the Jacobian with respect to log factors."""

    factors: np.ndarray
    shortfall: np.ndarray
    sensitivity: np.ndarray
    scale: np.ndarray

    def misfit(self) -> float:
        return float(np.linalg.norm(self.shortfall / self.scale))

    def step(self) -> np.ndarray:
        """Compute the Newton step by least squares, as factors are only identified up to scale."""
        scaled_jacobian = self.sensitivity / np.outer(self.scale, self.scale)
        step = (
            np.linalg.lstsq(scaled_jacobian, self.shortfall / self.scale, rcond=1e-12)[
                0
            ]
            / self.scale
        )
        return step / max(1.0, np.abs(step).max() / MAX_STEP_SIZE)


def _evaluate_factors(
    companies: DataFrame, factors: np.ndarray, accepted: np.ndarray
) -> _FactorEvaluation:
    """Compute the residuals and Jacobian in a single pass, collecting one row per month."""
    fitted_sql = "gifts_sent * factors[month] * adjusted_rate"
    cross_terms_sql = ", ".join(
        f"sum({fitted_sql} * sent[{m}] * adjusted_rate / all_accepted)"
        for m in range(MONTHS)
    )
    monthly_stats = aggregate(
        _explode_months(_with_rates(companies.filter("all_accepted > 0"), factors)),
        ["month"],
        fitted=expr(f"sum({fitted_sql})"),
        shared=expr(f"array({cross_terms_sql})"),
    )
    fitted = np.zeros(MONTHS)
    cross_terms = np.zeros((MONTHS, MONTHS))
    for row in monthly_stats.collect():
        fitted[row.month], cross_terms[row.month] = row.fitted, factors * row.shared
    scale = np.sqrt(np.maximum(accepted, 1))
    return _FactorEvaluation(
        factors, accepted - fitted, np.diag(fitted) - cross_terms, scale
    )


def _with_rates(companies: DataFrame, factors: np.ndarray) -> DataFrame:
    exposure = "aggregate(zip_with(sent, factors, (n, f) -> n * f), 0D, (sum, part) -> sum + part)"
    return companies.withColumn("factors", lit(factors)).withColumn(
        "adjusted_rate", expr(f"if(all_accepted = 0, 0D, all_accepted / {exposure})")
    )


def _explode_months(companies: DataFrame) -> DataFrame:
    """Explode the monthly arrays into one row per company and zero-based ``month`` with gifts."""
    exploded = companies.selectExpr("*", "posexplode(sent) AS (month, gifts_sent)")
    return exploded.filter("gifts_sent > 0").withColumn(
        "gifts_accepted", expr("accepted[month]")
    )
