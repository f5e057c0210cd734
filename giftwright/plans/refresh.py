"""Full refresh: builds and writes all ten models from the five raw tables."""

from __future__ import annotations

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from giftwright.functions.arithmetic import sum_or_zero, dollars_to_cents
from giftwright.operators.grouping import aggregate, union_all
from giftwright.plans.models import LAYERS, MARTS, MODEL_NAMES, STAGING, Models
from giftwright.session import run_concurrently
from giftwright.settings import AT_SNAPSHOT, Settings
from giftwright.sources.raw import RawTables
from giftwright.sources.schemas import SOURCE_TABLES
from giftwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tables within a step are independent of each other and depend only on earlier steps.
BUILD_STEPS = (STAGING, ("int_gifts_enriched",), ("int_sender_segment",), MARTS)

_CONTROL_TOTALS_SCHEMA = (
    "table_name string, layer string, row_count long, null_cells long, total_cents long"
)


def refresh(
    spark: SparkSession,
    source: str,
    destination: str,
    settings: Settings | None = None,
    *,
    resume: bool = False,
    through: str | None = None,
) -> list[str]:
    """Build and write all models in dependency order, reading upstream models from the warehouse.

    Each table is published only once fully written, and is tagged with the source fingerprint and
    settings used to build it.

    Args:
        spark: The Spark session.
        source: Directory of raw exports. Validated before anything is written.
        destination: Warehouse directory.
        settings: Settings for the whole run. The as-of date defaults to today in UTC.
        resume: Skip tables already built from the same source files and settings.
        through: Stop after the step that contains this table.

    Returns:
        The names of the tables written by this run.
    """
    if through is not None and through not in MODEL_NAMES:
        raise ValueError(f"Unknown model: {through}")
    settings = settings or Settings()
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, destination)
    run_concurrently(spark, raw.__getitem__, SOURCE_TABLES)
    build = {"source": raw.fingerprint(), "settings": settings.to_dict()}

    stored_tables: dict[str, DataFrame] = {}
    written_names: list[str] = []
    for step in BUILD_STEPS:
        pending_names = [
            name for name in step if not (resume and warehouse.tag(name) == build)
        ]
        run_concurrently(
            spark,
            partial(_store, Models(raw, settings, **stored_tables), warehouse, build),
            pending_names,
        )
        stored_tables |= {name: warehouse.read(name) for name in step}
        written_names += pending_names
        if through in step:
            break
    return written_names


def full_refresh(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Build and write all ten tables, then return control totals computed from the stored data."""
    warehouse = Warehouse(spark, destination)
    refresh(spark, source, warehouse.root, settings)
    return compute_control_totals(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, null count and monetary total of each model in the warehouse."""
    snapshot = warehouse.snapshot()
    total_cents_exprs = {
        "stg_gifts": sum_or_zero("final_amount_cents"),
        "int_gifts_enriched": sum_or_zero("final_amount_cents"),
        "fct_gmv_daily": sum_or_zero("gmv_cents"),
        "fct_sender_ltv": sum_or_zero(dollars_to_cents("gmv_lifetime_usd")),
    }

    def summarize_table(layer: str, name: str) -> DataFrame:
        df = snapshot.read(name)
        null_count_sql = " + ".join(
            f"count(*) - count(`{column}`)" for column in df.columns
        )
        return aggregate(
            df,
            [],
            table_name=lit(name),
            layer=lit(layer),
            row_count=count("*"),
            null_cells=expr(null_count_sql),
            total_cents=total_cents_exprs.get(name, expr("CAST(NULL AS BIGINT)")),
        )

    summaries = [
        summarize_table(layer, n)
        for layer, names in LAYERS.items()
        for n in names
        if n in snapshot
    ]
    return (
        union_all(summaries)
        if summaries
        else warehouse.spark.createDataFrame([], _CONTROL_TOTALS_SCHEMA)
    )


def sort_for_storage(models: Models, name: str) -> DataFrame:
    """Return the named model in the row order used for writing.

    Joins leave ``int_gifts_enriched`` unordered by ``sent_at``. Sorting within partitions needs no
    shuffle and lets time filters skip nearly all data pages.
    """
    df = getattr(models, name)
    return df.sortWithinPartitions("sent_at") if name == "int_gifts_enriched" else df


def _store(
    models: Models, warehouse: Warehouse, build: dict[str, Any], name: str
) -> None:
    warehouse.replace(name, sort_for_storage(models, name), build)
    log.info("Stored %s in %s", name, warehouse.root)
