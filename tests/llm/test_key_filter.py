"""Tests that the Bloom filter has no false negatives and few false positives."""

import pytest

from giftwright.llm.key_filter import apply_bloom_filter, partition_keys_by_shard


@pytest.mark.parametrize(("stated", "most_others"), [(50_000, 500), (0, 50_000)])
def test_bloom_filter_has_no_false_negatives_even_over_capacity(
    spark, stated, most_others
):
    df = spark.range(100_000).selectExpr("id", "xxhash64(id) AS key")
    filtered = apply_bloom_filter(
        df, partition_keys_by_shard(df.filter("id < 50000")), stated
    )
    ids = sorted(row.id for row in filtered.collect())
    assert ids[:50_000] == list(range(50_000))
    assert len(ids) - 50_000 < most_others
