"""Memory and shuffle cost of gift deduplication at low and high duplicate rates."""

from giftwright.operators.versions import deduplicate_snapshot


def test_deduplicating_unique_gifts_has_low_memory_overhead(spark, stage_figures):
    row_count = 2_000_000
    value_exprs = (f"id + {i} AS value_{i}" for i in range(8))
    gifts_df = spark.range(row_count, numPartitions=1).selectExpr(
        "xxhash64(id) AS gift_id", *value_exprs
    )
    with stage_figures("peakExecutionMemory") as peak_memory_bytes:
        deduplicate_snapshot(gifts_df).write.format("noop").mode("append").save()
    assert 0 < max(peak_memory_bytes) < 200 * row_count


def test_duplicates_are_dropped_before_shuffle(spark, shuffled_rows):
    gifts_df = spark.range(10_000, numPartitions=4).selectExpr(
        "nullif(id % 2, 0) AS gift_id"
    )
    with shuffled_rows() as shuffle_row_counts:
        gift_ids = [row.gift_id for row in deduplicate_snapshot(gifts_df).collect()]
    assert sorted(gift_ids, key=str) == [1, None]
    assert max(shuffle_row_counts) == 8
