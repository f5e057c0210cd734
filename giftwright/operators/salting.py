"""Key salting for gift joins skewed by a very large batch, sender or product.

Spark splits skewed join partitions automatically, but it detects them by compressed size, and
duplicate rows compress to almost nothing. Gift-level joins therefore detect hot keys by row count
and salt them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from giftwright.operators.joins import lookup
from giftwright.session import fits_broadcast, shuffle_partitions

# Fraction of rows sampled to detect hot keys. It affects partition balance, never the result.
COUNTED_SHARE = 0.01
# Salt buckets are this many times smaller than a partition, as several can hash to the same one.
SALTS_PER_PARTITION = 4


def find_hot_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Map each hot key to the number of salts it needs. Null is treated as a regular key.

    The threshold is relative to the rows per partition, so more shuffle partitions lower it. The
    number of hot keys and salts is therefore bounded by the number of partitions.
    """
    num_buckets = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    sample = rows.select(key).sample(COUNTED_SHARE, seed=0)
    bucket_size = sample.count() / num_buckets
    counts = sample.groupBy(key).count().filter(col("count") >= max(bucket_size, 2))
    return {
        value: 2 ** int(count / bucket_size).bit_length()
        for value, count in counts.collect()
    }


def salted_lookup(
    gifts: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Mapping[object, int],
    how: str = "left",
) -> DataFrame:
    """Join like :func:`lookup`, salting ``hot_keys`` and replicating their lookup rows per salt.

    The salt hashes the gift ID, to spread distinct gifts, and the input partition ID, to spread
    duplicates. Unlike a random salt, both stay the same when a failed task is retried.
    """
    if not hot_keys:
        return lookup(gifts, lookup_df, key, how)
    num_salts = _salt_count(key, hot_keys)
    salted = gifts.withColumn(
        "_salt", pmod(F.hash("gift_id", spark_partition_id()), num_salts)
    )
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def find_keys_to_salt(
    gifts: DataFrame, lookup_df: DataFrame, key: str
) -> dict[object, int]:
    """Return the hot keys in ``gifts``, or an empty dict if the lookup table can be broadcast."""
    return {} if fits_broadcast(lookup_df) else find_hot_keys(gifts, key)


def _salt_count(key: str, hot_keys: Mapping[object, int]) -> Column:
    """Return an expression for the number of salts assigned to a row's key.

    Salt counts are powers of two, so a few ``isin`` checks cover any number of hot keys.
    """
    keys_by_salt_count = defaultdict(list)
    for value, num_salts in hot_keys.items():
        keys_by_salt_count[num_salts].append(value)
    count_expr = when(isnull(key), hot_keys.get(None, 1))
    for num_salts, values in keys_by_salt_count.items():
        count_expr = count_expr.when(col(key).isin(values), num_salts)
    return count_expr.otherwise(1)
