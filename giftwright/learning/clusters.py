"""Cluster companies by sending behaviour, as a data-driven check on the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    row_number,
    transform,
)

from giftwright.learning.linear import create_single_row_df
from giftwright.operators.grouping import aggregate
from giftwright.plans.models import Models
from giftwright.settings import Settings
from giftwright.sources.scratch import materialize
from giftwright.sources.warehouse import Warehouse

FEATURES = {
    "log_volume": "ln(total_gifts_sent)",
    "log_batch_size": "ln(median_gifts_per_batch)",
    "acceptance": "acceptance_rate",
}
# K-means can produce empty clusters, so try each seed until all clusters are non-empty.
SEEDS = range(1, 21)


def company_behaviour_clusters(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings | None = None,
    clusters: int = 4,
) -> DataFrame:
    """Cluster companies that meet the minimum gift count by volume, batch size and acceptance.

    Clusters are numbered by ascending acceptance rate. The segment is included for comparison and
    is not a feature. The scaling statistics and cluster means are written to the warehouse.
    """
    models = Models.open(spark, source, settings)
    companies = materialize(
        models.int_sender_segment.filter(
            "company_id IS NOT NULL AND acceptance_rate IS NOT NULL"
        ).filter(col("total_gifts_sent") >= models.settings.rule.min_gifts)
    )
    scaling_stats = compute_scaling_stats(companies)
    points = standardize(companies, scaling_stats)
    assignments = assign_clusters(points, fit_centroids(points, clusters))
    with Warehouse(spark, destination).transaction() as transaction:
        transaction.replace(
            "cluster_scaling", create_single_row_df(spark, scaling_stats)
        )
        means = transaction.replace("cluster_means", summarize_clusters(assignments))
    clustered = assignments.join(means.select("centre", "cluster_id"), "centre")
    return clustered.select(*companies.columns, "cluster_id")


def compute_scaling_stats(companies: DataFrame) -> dict[str, float]:
    """Compute ``<feature>_mean`` and ``<feature>_deviation`` (exactly 0 for a constant feature)."""
    aggs = {}
    for name, sql in FEATURES.items():
        aggs[f"{name}_mean"] = expr(f"avg({sql})")
        aggs[f"{name}_deviation"] = expr(
            f"if(min({sql}) < max({sql}), stddev_pop({sql}), 0)"
        )
    return aggregate(companies, [], **aggs).first().asDict()


def standardize(companies: DataFrame, scaling_stats: dict[str, float]) -> DataFrame:
    """Add a ``point`` array column containing each company's feature z-scores."""
    z_scores = [
        (
            (expr(sql) - scaling_stats[f"{name}_mean"])
            / scaling_stats[f"{name}_deviation"]
            if scaling_stats[f"{name}_deviation"]
            else lit(0.0)
        )
        for name, sql in FEATURES.items()
    ]
    return companies.withColumn("point", array(*z_scores))


def fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return k-means centroids, or the distinct points if there are at most ``num_clusters``."""
    distinct_points = points.select("point").distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        return [row.point for row in distinct_points]
    vectors = points.select(array_to_vector("point").alias("features"))
    for seed in SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-3).fit(vectors)
        sizes = model.summary.clusterSizes
        if len(sizes) == num_clusters and all(sizes):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(f"K-means found no {num_clusters} non-empty clusters")


def assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add a ``centre`` column with the 1-based index of each point's nearest centroid."""
    distances = transform(
        lit(centroids).cast("array<array<double>>"),
        lambda centroid: sum(
            (col("point")[i] - centroid[i]) ** 2 for i in range(len(FEATURES))
        ),
    )
    return points.withColumn("centre", array_position(distances, array_min(distances)))


def summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Return one row per cluster with its ID, size and feature means."""
    means = aggregate(
        assignments,
        ["centre"],
        companies=count("*"),
        first_company_id=F.min("company_id"),
        mean_acceptance_rate=expr("avg(rint(10000 * acceptance_rate)) / 10000"),
        **{name: avg(col("point")[i]) for i, name in enumerate(FEATURES)},
    )
    rank = row_number().over(Window.orderBy("mean_acceptance_rate", "first_company_id"))
    return means.withColumn("cluster_id", (rank - 1).cast("long"))
