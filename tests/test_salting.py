"""Test that hot keys are detected and salted without changing join results."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from giftwright import Models
from giftwright.operators.joins import lookup
from giftwright.operators.salting import find_hot_keys, find_keys_to_salt, salted_lookup
from giftwright.session import temporary_options
from tests.comparing import assert_same_rows, get_executed_plan

ROW_COUNT = 120_000


@pytest.fixture
def unaided(spark):
    """Run without automatic broadcast joins, partition coalescing or skew splitting."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_options(spark, options):
        yield


@pytest.fixture
def gifts(spark):
    """Return gifts split evenly: a hot batch, duplicates of one gift, null and unique batch IDs."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "if(id % 4 = 1, 1, id) AS gift_id",
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN id END AS batch_id",
    )


@pytest.fixture
def batches(spark):
    return spark.range(1000).selectExpr("id AS batch_id", "-id AS sender_user_id")


def test_hot_key_detection_counts_nulls_and_duplicates(gifts):
    assert set(find_hot_keys(gifts, "batch_id")) == {0, 1, None}
    assert list(find_hot_keys(gifts.filter("batch_id = 1"), "batch_id")) == [1]
    assert find_hot_keys(gifts.filter("batch_id > 1"), "batch_id") == {}
    assert find_hot_keys(gifts.filter("false"), "batch_id") == {}


def test_broadcast_join_is_not_salted(gifts, batches):
    assert find_keys_to_salt(gifts, batches, "batch_id") == {}


def test_salting_spreads_hot_keys_across_partitions(unaided, gifts, batches):
    joined = salted_lookup(
        gifts, batches, "batch_id", find_keys_to_salt(gifts, batches, "batch_id")
    )
    partition_sizes = joined.groupBy(spark_partition_id()).agg(count("*").alias("size"))
    assert (
        max(partition.size for partition in partition_sizes.collect()) < ROW_COUNT / 10
    )


def test_hot_key_threshold_drops_with_more_shuffle_partitions(spark, unaided, batches):
    gifts = spark.range(400_000).selectExpr(
        "id AS gift_id", "if(id % 200 = 0, 0, id) AS batch_id"
    )
    assert find_hot_keys(gifts, "batch_id") == {}
    with temporary_options(spark, {"spark.sql.shuffle.partitions": "1000"}):
        hot_keys = find_hot_keys(gifts, "batch_id")
    assert list(hot_keys) == [0]
    joined = salted_lookup(gifts, batches, "batch_id", hot_keys)
    partitions = (
        joined.select("batch_id", spark_partition_id())
        .filter("batch_id = 0")
        .distinct()
    )
    assert partitions.count() > 8


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot", [[None], [0, 1, None], [3, 5003]])
def test_salted_lookup_matches_unsalted_for_any_hot_keys(gifts, batches, hot, how):
    subset_df = gifts.filter("gift_id BETWEEN 2 AND 6000")
    salted_df = salted_lookup(
        subset_df, batches, "batch_id", dict(zip(hot, (8, 2, 32))), how
    )
    assert_same_rows(salted_df, lookup(subset_df, batches, "batch_id", how))


def test_gift_level_joins_are_salted_but_preaggregated_joins_are_not(
    spark, unaided, awkward
):
    models = Models.open(spark, awkward)
    assert "_salt" in get_executed_plan(models.int_gifts_enriched)
    assert "_salt" not in get_executed_plan(models.int_sender_segment)
