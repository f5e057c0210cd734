"""Partition the pairwise comparisons within a large bucket into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)


def assign_tiles(
    df: DataFrame, bucket_col: str, id_cols: list[str], n_blocks: Column
) -> DataFrame:
    """Hash each bucket's members into ``n_blocks`` blocks and replicate each row once per block.

    Adds ``tile``, which identifies a pair of blocks, and ``side``. Any two members of a bucket
    share exactly one tile in which their sides sum to 0. A single-block bucket has one tile.
    """
    block = pmod(xxhash64(*id_cols), n_blocks)
    other_block = col("_other_block")
    exploded_df = df.withColumn("_other_block", explode(sequence(lit(0), n_blocks - 1)))
    tile = xxhash64(bucket_col, least(block, other_block), greatest(block, other_block))
    side = signum(block - other_block).cast("byte")
    return exploded_df.withColumns({"tile": tile, "side": side}).drop("_other_block")
