"""Bucketed Parquet I/O, which lets Spark join and group on the bucket column without a shuffle.

Spark reads bucketing metadata only from the catalog, so each read or write temporarily registers
an external table. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_buckets(
    df: DataFrame, path: str, bucket_col: str, num_buckets: int, codec: str
) -> None:
    """Write bucketed Parquet to a new directory. Each task writes one file per non-empty bucket."""
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(num_buckets, bucket_col).sortBy(bucket_col)
        writer.saveAsTable(table_name, format="parquet", path=path, compression=codec)


def read_buckets(
    spark: SparkSession,
    path_glob: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read the directories matching a glob. They must all share the same bucket spec."""
    with _temporary_table_name(spark) as table_name:
        location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY (`{bucket_col}`) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).alias("buckets")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"giftwright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
