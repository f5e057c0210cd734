"""A Bloom filter of 64-bit hashes, built and applied in Spark SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    expr,
    get,
    shiftrightunsigned,
    sort_array,
    struct,
)

from giftwright.operators.grouping import aggregate
from giftwright.session import shuffle_partitions

# The filter is broadcast as one array of longs per shard, and never takes more than 16 MB.
_SHARD_BITS = 10
_MAX_SHARD_WORDS = 2**11
_KEYS_PER_WORD = 4
# The false positive rate is about 0.5% up to this many keys, and increases beyond that.
CAPACITY = _KEYS_PER_WORD * _MAX_SHARD_WORDS << _SHARD_BITS


def partition_keys_by_shard(df: DataFrame) -> DataFrame:
    """Return each row's ``shard`` and ``key``, repartitioned by ``shard``."""
    keys = df.select(_shard_id().alias("shard"), "key")
    return keys.repartition(shuffle_partitions(df.sparkSession), "shard")


def apply_bloom_filter(df: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys``, plus some false positives, without shuffling ``df``.

    Args:
        df: Rows to filter, with a hash in ``key`` and any other columns.
        keys: Output of :func:`partition_keys_by_shard`.
        num_keys: Estimated key count, used to size the filter. A poor estimate never causes
            false negatives.
    """
    words_per_shard = min(
        num_keys // (_KEYS_PER_WORD << _SHARD_BITS) + 1, _MAX_SHARD_WORDS
    )
    # The lowest 30 bits of a key select five bits within a word; the next 24 select the word.
    bits = (
        expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")
        for shift in range(0, 30, 6)
    )
    mask = reduce(Column.bitwiseOR, bits)
    word_index = expr(
        f"int(shiftright((shiftright(key, 30) & {2**24 - 1}) * {words_per_shard}, 24))"
    )
    words = aggregate(
        keys.withColumn("word", word_index), ["shard", "word"], bits=bit_or(mask)
    )
    sparse_words = sort_array(collect_list(struct("word", "bits")))
    shards = aggregate(words, ["shard"], used=sparse_words)
    # No inserted key maps to an empty word, so gaps can be filled with the next populated word.
    dense_words_sql = """flatten(transform(
        used, (w, i) -> array_repeat(w.bits, w.word - coalesce(get(used, i - 1).word, -1))
    ))"""
    bloom_filter = broadcast(
        shards.select("shard", expr(dense_words_sql).alias("words"))
    )
    all_bits_set = mask.bitwiseAND(bitwise_not(get("words", word_index))) == 0
    # Avoid a semi join: Spark would push it below the hashing and rehash on every use of the key.
    return df.join(bloom_filter, (_shard_id() == col("shard")) & all_bits_set).select(
        df.columns
    )


def _shard_id() -> Column:
    return shiftrightunsigned("key", 64 - _SHARD_BITS)
