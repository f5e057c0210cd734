"""Jobs that build a single model from its sources, overwrite its table and return the stored data.

Each job takes a ``source`` directory of raw exports, a warehouse ``destination`` and ``settings``.
To build all ten, prefer :func:`giftwright.plans.refresh.refresh`, which reuses upstream results.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from giftwright.plans.models import Models
from giftwright.settings import AT_SNAPSHOT, Settings
from giftwright.sources.raw import RawTables
from giftwright.sources.warehouse import Warehouse


def store_model(
    name: str,
    spark: SparkSession,
    source: str,
    destination: str | None,
    settings: Settings,
) -> DataFrame:
    """Build the named model and overwrite its table. A failed build leaves the table unchanged."""
    df = getattr(Models(RawTables(spark, source), settings), name)
    return Warehouse(spark, destination).replace(name, df)


def stg_companies(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Clean and cast the raw customer accounts."""
    return store_model("stg_companies", spark, source, destination, settings)


def stg_users(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Clean and cast the raw users."""
    return store_model("stg_users", spark, source, destination, settings)


def stg_gift_batches(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Clean and cast the raw gift batches (one per send action)."""
    return store_model("stg_gift_batches", spark, source, destination, settings)


def stg_products(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Clean and cast the raw product catalogue."""
    return store_model("stg_products", spark, source, destination, settings)


def stg_gifts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Cast the raw gifts and flag lifecycle stages, out-of-order events and censored timestamps."""
    return store_model("stg_gifts", spark, source, destination, settings)


def int_gifts_enriched(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Denormalize gifts with batch, sender, company and product data to avoid downstream joins."""
    return store_model("int_gifts_enriched", spark, source, destination, settings)


def int_sender_segment(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Classify each company as mass outreach or targeted by volume, batch size and acceptance."""
    return store_model("int_sender_segment", spark, source, destination, settings)


def fct_gmv_daily(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Aggregate gross merchandise value (GMV) by acceptance date, when the sender is charged."""
    return store_model("fct_gmv_daily", spark, source, destination, settings)


def fct_acceptance_rate(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Compute the acceptance rate by send date for gifts past the maturity window."""
    return store_model("fct_acceptance_rate", spark, source, destination, settings)


def fct_sender_ltv(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Compute each sender's lifetime value and their value in the first 180 days."""
    return store_model("fct_sender_ltv", spark, source, destination, settings)


def table_replace(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
    restated_as_of: date = date(2025, 6, 30),
) -> DataFrame:
    """Rebuild the acceptance mart as of ``restated_as_of``, fully overwriting the existing table.

    If the mart does not exist at the destination, it is first built using ``settings``.
    """
    warehouse = Warehouse(spark, destination)
    if "fct_acceptance_rate" not in warehouse:
        fct_acceptance_rate(spark, source, warehouse.root, settings)
    restated_settings = replace(settings, as_of=restated_as_of)
    return fct_acceptance_rate(spark, source, warehouse.root, restated_settings)
