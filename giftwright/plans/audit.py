"""Write-audit-publish refresh that checks all ten tables for duplicate keys before publishing."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json

from giftwright.operators.grouping import aggregate, union_all
from giftwright.operators.marts import ACCEPTANCE_KEY, GMV_KEY
from giftwright.plans.models import Models
from giftwright.plans.refresh import (
    BUILD_STEPS,
    compute_control_totals,
    sort_for_storage,
)
from giftwright.session import run_concurrently
from giftwright.settings import AT_SNAPSHOT, Settings
from giftwright.sources.raw import RawTables
from giftwright.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

AUDIT_TABLE = "refresh_audits"
DUPLICATE_KEYS_TABLE = "refresh_repeated_keys"
# The unique key columns of each table.
GRAINS = {
    "stg_companies": ("company_id",),
    "stg_users": ("user_id",),
    "stg_gift_batches": ("batch_id",),
    "stg_gifts": ("gift_id",),
    "stg_products": ("product_id",),
    "int_gifts_enriched": ("gift_id",),
    "int_sender_segment": ("company_id",),
    "fct_gmv_daily": GMV_KEY,
    "fct_acceptance_rate": ACCEPTANCE_KEY,
    "fct_sender_ltv": ("sender_user_id",),
}


def audited_refresh(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = AT_SNAPSHOT,
) -> DataFrame:
    """Rebuild all ten tables, and publish them atomically only if none has duplicate keys."""
    raw = RawTables(spark, source)
    return write_audit_publish(
        Warehouse(spark, destination), raw, settings, raw.fingerprint()
    )


def write_audit_publish(
    warehouse: Warehouse,
    raw: RawTables | Mapping[str, DataFrame],
    settings: Settings,
    source: str,
) -> DataFrame:
    """Build and audit the ten tables in one transaction, then publish all or none of them.

    A failed audit does not raise. Every run appends its results to ``refresh_audits``
    and any duplicate keys to ``refresh_repeated_keys``.

    Args:
        warehouse: The destination warehouse.
        raw: The five raw exports.
        settings: The settings for the whole run.
        source: An identifier for the exports, recorded in the table metadata.

    Returns:
        One row per table with the audit results and the currently published row count and total
        cents. The published totals are null until a run has been published.
    """
    run_number = 1 + warehouse.tag(AUDIT_TABLE).get("run", 0)
    tag = {"source": source, "settings": settings.to_dict(), "run": run_number}
    with warehouse.transaction(tag) as transaction:
        candidates: dict[str, DataFrame] = {}
        for step in BUILD_STEPS:
            build = partial(_build, transaction, Models(raw, settings, **candidates))
            candidates.update(zip(step, run_concurrently(warehouse.spark, build, step)))
        run_column = lit(run_number).cast("long").alias("run_number")
        duplicates = union_all(
            _find_duplicate_keys(*candidate) for candidate in candidates.items()
        )
        violations = transaction.append(
            DUPLICATE_KEYS_TABLE, duplicates.select(run_column, "*")
        )
        is_valid = violations.isEmpty()
        summary = _count_per_table(candidates, violations).withColumn(
            "is_published", lit(is_valid)
        )
        results = transaction.append(AUDIT_TABLE, summary.select(run_column, "*"))
        if not is_valid:
            log.warning(
                "Run %s was rejected; see %s in %s",
                run_number,
                DUPLICATE_KEYS_TABLE,
                warehouse.root,
            )
            transaction.withhold(candidates)
    published_totals = compute_control_totals(warehouse).selectExpr(
        "table_name", "row_count AS visible_rows", "total_cents AS visible_cents"
    )
    report = results.join(published_totals, "table_name", "left")
    return report.select(*results.columns, "visible_rows", "visible_cents")


def _build(transaction: Transaction, models: Models, name: str) -> DataFrame:
    return transaction.replace(name, sort_for_storage(models, name))


def _find_duplicate_keys(name: str, rows: DataFrame) -> DataFrame:
    """Return each duplicate key in the table as JSON, with its row count."""
    duplicates = aggregate(rows, GRAINS[name], row_count=count("*")).filter(
        "row_count > 1"
    )
    key_json = to_json(struct(*GRAINS[name]), {"ignoreNullFields": "false"})
    return duplicates.select(
        lit(name).alias("table_name"), key_json.alias("key"), "row_count"
    )


def _count_per_table(
    candidates: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    row_counts = (
        aggregate(df, [], table_name=lit(name), candidate_rows=count("*"))
        for name, df in candidates.items()
    )
    return aggregate(
        union_all([*row_counts, violations]),
        ["table_name"],
        candidate_rows=F.sum("candidate_rows"),
        repeated_keys=count("key"),
    )
