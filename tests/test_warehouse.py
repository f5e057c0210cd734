"""Tests for atomic warehouse writes, table layout and scratch storage."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from giftwright import Warehouse
from giftwright.sources.files import Location
from giftwright.sources.scratch import materialize, scratch_scope
from giftwright.sources.warehouse import MAX_SMALL_FOLDERS, ConcurrentWriteError
from tests.comparing import assert_rows, get_executed_plan


def test_replace_overwrites_table_without_affecting_open_readers(spark, warehouse):
    previous_df = warehouse.replace("numbers", spark.range(2))
    [previous_folder] = warehouse.folders("numbers")
    warehouse.replace("numbers", spark.range(7, 8))
    assert_rows(Warehouse(spark, warehouse.root).read("numbers"), (7,))
    assert_rows(previous_df, (0,), (1,))
    assert warehouse.unused_folders() == [previous_folder]


def test_failed_write_rolls_back_transaction(spark, warehouse):
    warehouse.replace("first", spark.range(1), {"run": 1})
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(PySparkException), warehouse.transaction(
        {"run": 2}
    ) as transaction:
        transaction.replace("first", spark.range(5, 6))
        transaction.replace("second", failing_df)
    assert_rows(warehouse.read("first"), (0,))
    assert warehouse.tag("first") == {"run": 1}
    with pytest.raises(LookupError, match="second"):
        warehouse.read("second")


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("first", spark.range(1))
        warehouse.replace("second", spark.range(1))
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as transaction:
        transaction.append("first", spark.range(1))
        warehouse.replace("first", spark.range(9, 10))
    assert_rows(warehouse.read("first"), (9,))
    assert "second" in warehouse


@pytest.mark.parametrize("key", ["k", ["k"]], ids=["bucketed", "plain"])
def test_upsert_inserts_updates_and_deletes_by_key(spark, tmp_path, key):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    expected, rng = {}, random.Random(1)
    for value in range(1, MAX_SMALL_FOLDERS + 3):
        changes = {
            k: rng.choice([value, value, -1]) for k in rng.sample([None, *range(8)], 3)
        }
        values_sql = ", ".join(f"(bigint({k}), {v})" for k, v in changes.items())
        changes_df = spark.sql(f"VALUES {values_sql.replace('None', 'NULL')}").toDF(
            "k", "v"
        )
        with warehouse.transaction() as transaction:
            transaction.upsert("pairs", changes_df, key, delete_if=col("v") < 0)
        expected = {k: v for k, v in (expected | changes).items() if v >= 0}
        assert_rows(warehouse.read("pairs"), *expected.items())
    assert_rows(spark.read.parquet(*warehouse.folders("pairs")), *expected.items())


def test_bucketed_table_is_not_shuffled_on_upsert_or_aggregation(
    spark, warehouse, no_broadcast, shuffled_rows
):
    with warehouse.transaction() as transaction:
        transaction.replace("numbers", spark.range(100_000), bucket_by="id")
    with shuffled_rows() as shuffle_row_counts:
        for start_id in range(99_000, 103_000, 1000):
            with warehouse.transaction() as transaction:
                transaction.upsert(
                    "numbers", spark.range(start_id, start_id + 500), "id"
                )
    assert 0 < sum(shuffle_row_counts) <= 4 * 2 * 500
    table_df = warehouse.read("numbers")
    assert table_df.count() == 101_500
    assert len(table_df.inputFiles()) <= 2 * 8
    assert "Exchange" not in get_executed_plan(table_df.groupBy("id").count())


def test_small_appends_are_compacted(spark, warehouse):
    append_count = MAX_SMALL_FOLDERS + 1
    for i in range(append_count):
        with warehouse.transaction() as transaction:
            transaction.append("log", spark.range(i, i + 1))
    assert_rows(warehouse.read("log"), *((i,) for i in range(append_count)))
    assert len(warehouse.folders("log")) == 2


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("log", spark.range(1))
    with pytest.raises(
        ValueError, match="has the columns"
    ), warehouse.transaction() as transaction:
        transaction.append("log", spark.range(1).selectExpr("string(id) AS id"))


def test_scratch_data_is_written_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)
    assert Warehouse(spark).root.startswith(checkpoint_dir)


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    def file_exists(df):
        return Location(spark, df.inputFiles()[0]).exists()

    before_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_df = materialize(before_df)
        table_df = Warehouse(spark).replace("numbers", scoped_df)
    after_df = materialize(table_df)
    assert [file_exists(df) for df in (before_df, scoped_df, table_df, after_df)] == [
        True,
        False,
        True,
        True,
    ]


def test_temporary_location_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), Location(spark, tmp_path).temporary():
        pass
    assert tmp_path.exists()


@pytest.mark.parametrize("bucket_by", [None, "id"])
def test_tables_use_less_storage_than_default_parquet(
    spark, warehouse, tmp_path, bucket_by
):
    df = spark.range(50_000).selectExpr("id", "md5(string(id)) AS note")
    df.write.parquet(baseline_path := str(tmp_path / "plain"))
    with warehouse.transaction() as transaction:
        transaction.replace("notes", df, bucket_by)
    [table_path] = warehouse.folders("notes")
    assert (
        Location(spark, table_path).size()
        < 0.75 * Location(spark, baseline_path).size()
    )
