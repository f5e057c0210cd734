"""Test the physical plan properties that the jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count

from giftwright import AT_SNAPSHOT, Models, refresh
from giftwright.functions.lifecycle import is_recent
from giftwright.operators.grouping import aggregate
from giftwright.operators.joins import lookup, rows_with
from giftwright.plans.models import INTERMEDIATE, MARTS
from giftwright.reports import funnel, history, monitoring
from giftwright.session import (
    INPUT_BYTES_PER_PARTITION,
    temporary_options,
    scale_shuffle_partitions,
)
from tests.comparing import assert_same_rows, get_executed_plan, query_duckdb_rows


@pytest.fixture
def nothing_is_small(spark):
    """Disable auto-broadcast and lower the AQE size thresholds to simulate large tables."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with temporary_options(spark, options):
        yield


@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys: lookup(df, keys, "k"),
        lambda df, keys: rows_with(df, keys, ["k"]),
    ],
    ids=["lookup", "rows_with"],
)
def test_skew_join_applies_against_unmaterialized_aggregate(
    spark, nothing_is_small, join
):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "hash(if(id % 3 = 0, 0, id % 5000)) AS k", "md5(string(id)) AS payload"
    )
    assert "skew=true" in get_executed_plan(
        join(df, aggregate(df, ["k"], n=count("*")))
    )


@pytest.mark.parametrize("name", [*INTERMEDIATE, *MARTS])
def test_models_avoid_broadcast_single_partition_and_udfs(
    spark, awkward, nothing_is_small, name
):
    model_df = getattr(Models.open(spark, awkward), name)
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python", get_executed_plan(model_df)
    )
    assert_same_rows(model_df, query_duckdb_rows(awkward, f"SELECT * FROM {name}"))


def test_gift_subset_joins_only_referenced_batches(spark, awkward, no_broadcast):
    models = Models.open(spark, awkward)
    gifts_df = models.stg_gifts.filter("batch_id BETWEEN 20 AND 40 OR batch_id IS NULL")
    pruned = models.over_part(gifts_df)
    unpruned = models.over(gifts_df)
    assert 0 < pruned.stg_gift_batches.count() <= 21
    assert_same_rows(pruned.int_gifts_enriched, unpruned.int_gifts_enriched)
    assert_same_rows(pruned.fct_sender_ltv, unpruned.fct_sender_ltv)


def test_scans_prune_unused_columns(spark, awkward):
    with temporary_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(Models.open(spark, awkward).int_sender_segment)
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {
        "batch_id:bigint,sent_at:string,opened_at:string,accepted_at:string",
        "batch_id:bigint,sender_user_id:bigint",
        "user_id:bigint,company_id:bigint",
        "company_id:bigint",
    }


def test_lifecycle_filter_does_not_reparse_timestamps(spark, awkward):
    gifts_df = Models.open(spark, awkward).gifts
    booked_df = gifts_df.filter("was_accepted AND NOT has_lifecycle_anomaly")
    plan = get_executed_plan(booked_df.select("accepted_at"))
    assert len(re.findall(r"RLIKE\(accepted_at", plan)) == 1


def test_id_filter_is_pushed_down_through_staging(spark, awkward):
    gifts_df = Models.open(spark, awkward).stg_gifts
    plan = get_executed_plan(
        gifts_df.filter("batch_id = 5").select("gift_id", "sent_at")
    )
    assert "EqualTo(batch_id,5)" in plan


@pytest.mark.parametrize(
    "job", [monitoring.mart_reconciliation, history.gmv_by_historical_segment]
)
def test_multi_pass_report_scans_raw_gifts_once(spark, awkward, monkeypatch, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with temporary_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(get_executed_plan(job(spark, awkward)))
    assert "".join(plans).count("/gifts.parquet") == 1


def test_recent_gifts_filter_skips_old_parquet_pages(
    spark, awkward, warehouse, no_broadcast
):
    small_pages = {
        "parquet.page.row.count.limit": "50",
        "parquet.page.size.row.check.min": "10",
    }
    with temporary_options(spark, small_pages):
        refresh(
            spark, awkward, warehouse.root, AT_SNAPSHOT, through="int_gifts_enriched"
        )
    gifts_df = warehouse.read("int_gifts_enriched")
    recent_df = gifts_df.filter(is_recent(AT_SNAPSHOT))
    recent_count = len(recent_df.collect())
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        0
        < recent_count
        <= scan.metrics().apply("numOutputRows").value()
        < gifts_df.count() / 3
    )


def test_report_on_warehouse_joins_only_segments(spark, refreshed):
    with temporary_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(funnel.in_flight_gifts(spark, refreshed))
    assert plan.count("FileScan") == 2
    assert "GreaterThanOrEqual(sent_at,2025-12-18" in plan


def test_shuffle_partitions_scale_with_input_and_never_decrease(spark):
    session = spark.newSession()
    for partitions in (5000, 10):
        scale_shuffle_partitions(session, partitions * INPUT_BYTES_PER_PARTITION)
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "5000"
    )
