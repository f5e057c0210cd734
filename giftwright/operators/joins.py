"""Joins that tolerate skewed keys.

None of them forces a broadcast. Spark broadcasts the right side if its measured size is under the
session's threshold. Otherwise it shuffles both sides and splits any skewed partition of the left
side across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join to a lookup table that is unique on the join key. Null keys never match.

    Spark only splits a skewed partition if both sides come directly from a shuffle. A table just
    grouped by the key needs no further shuffle, so an identity expression on the key forces one.
    """
    rekeyed = lookup_df.withColumn(key, expr(f"element_at(array(`{key}`), 1)"))
    return df.join(rekeyed, key, how)


def rows_with(df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``, using a null-safe left semi join."""
    return _filter_by_key(df, other_df, key_cols, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, using a null-safe left anti join."""
    return _filter_by_key(df, other_df, key_cols, "left_anti")


def _filter_by_key(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    other_keys = other_df.selectExpr(
        *(f"`{name}` AS `_other_{name}`" for name in key_cols)
    )
    join_condition = " AND ".join(f"`{name}` <=> `_other_{name}`" for name in key_cols)
    return df.join(other_keys, expr(join_condition), how)
