"""Test source validation and failure recovery in the full refresh."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from giftwright import AT_SNAPSHOT, Models, refresh
from giftwright.operators import segmentation
from giftwright.plans.models import MARTS, MODEL_NAMES, STAGING
from giftwright.settings import today
from giftwright.sources.schemas import SourceError
from tests.comparing import assert_same_rows, query_duckdb_rows
from tests.exports import ExportBuilder, write_table


def test_failed_refresh_resumes_from_incomplete_table(
    spark, awkward, warehouse, monkeypatch
):
    original_fn = segmentation.segment_companies
    failing_expr = expr(
        "if(company_id = 5, raise_error('executor lost'), total_gifts_sent)"
    )
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            segmentation,
            "segment_companies",
            lambda *args: original_fn(*args).withColumn(
                "total_gifts_sent", failing_expr
            ),
        )
        refresh(spark, awkward, warehouse.root, AT_SNAPSHOT)
    assert Path(warehouse.root, "int_sender_segment").exists()
    assert "int_sender_segment" not in warehouse
    committed_dirs = warehouse.folders("int_gifts_enriched")

    written_tables = refresh(spark, awkward, warehouse.root, AT_SNAPSHOT, resume=True)
    assert written_tables == ["int_sender_segment", *MARTS]
    assert warehouse.folders("int_gifts_enriched") == committed_dirs
    for name in MODEL_NAMES:
        assert_same_rows(
            warehouse.read(name), query_duckdb_rows(awkward, f"SELECT * FROM {name}")
        )
    assert refresh(spark, awkward, warehouse.root, AT_SNAPSHOT, resume=True) == []


def test_resume_rebuilds_tables_when_source_or_settings_change(
    spark, warehouse, tmp_path
):
    source = ExportBuilder().write(tmp_path / "exports")

    def refresh_staging(settings):
        return refresh(
            spark, source, warehouse.root, settings, resume=True, through="stg_users"
        )

    assert refresh_staging(None) == list(STAGING)
    assert warehouse.tag("stg_gifts")["settings"]["as_of"] == today().isoformat()
    assert refresh_staging(AT_SNAPSHOT) == list(STAGING)
    assert refresh_staging(AT_SNAPSHOT) == []
    write_table(f"{source}/users.parquet", "users", [{"user_id": 1}])
    assert refresh_staging(AT_SNAPSHOT) == list(STAGING)
    assert warehouse.read("stg_users").count() == 1


def test_missing_table_error_includes_table_name(spark, warehouse, tmp_path):
    with pytest.raises(SourceError, match="raw table companies is missing"):
        refresh(spark, str(tmp_path), warehouse.root)


@pytest.mark.parametrize(
    ("users", "complaint"),
    [
        (
            {"user_id": [1], "created_at": ["2025-01-01"]},
            "lacks the column.* company_id",
        ),
        (
            {"user_id": [1], "created_at": [True], "company_id": [1]},
            "created_at .* is boolean",
        ),
    ],
)
def test_invalid_schema_fails_before_any_write(
    spark, warehouse, tmp_path, users, complaint
):
    source = ExportBuilder().write(tmp_path / "exports")
    pq.write_table(pa.table(users), f"{source}/users.parquet")
    with pytest.raises(SourceError, match=complaint):
        refresh(spark, source, warehouse.root)
    assert not Path(warehouse.root).exists()


def test_different_as_of_date_recomputes_from_stored_gifts(
    spark, refreshed, sample_data
):
    midyear_models = Models.open(
        spark, refreshed, replace(AT_SNAPSHOT, as_of=date(2025, 6, 30))
    )
    expected = query_duckdb_rows(sample_data / "sf0.01", "SELECT * FROM table_replace")
    assert_same_rows(midyear_models.fct_acceptance_rate, expected)
