"""Access to the raw exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from giftwright.session import configure, scale_shuffle_partitions
from giftwright.sources.files import Location
from giftwright.sources.schemas import SOURCE_TABLES, SourceError, resolve_schema
from giftwright.sources.warehouse import Warehouse


class RawTables:
    """Raw tables in a directory: ``<table>.parquet`` exports or tables written by a CSV load."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self._spark = configure(spark)
        self._folder = Location(spark, source_dir)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            paths = self._paths(table)
            scale_shuffle_partitions(
                self._spark, sum(Location(self._spark, path).size() for path in paths)
            )
            file_schema = self._spark.read.parquet(*paths).schema
            read_schema = resolve_schema(table, file_schema, self._folder.path)
            self._opened[table] = self._spark.read.schema(read_schema).parquet(*paths)
        return self._opened[table]

    def fingerprint(self, tables: Sequence[str] = SOURCE_TABLES) -> str:
        """Return a hash that changes when any file in these tables is added, removed or rewritten.

        The hash covers file paths, sizes and modification times; file contents are not read.
        """
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reduce(
            DataFrame.union, (reader.load(self._paths(name)) for name in tables)
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files.agg(F.hex(digest)).first()[0]

    @cached_property
    def _loaded(self) -> Warehouse:
        return Warehouse(self._spark, self._folder.path)

    def _paths(self, table: str) -> list[str]:
        export = self._folder / f"{table}.parquet"
        if export.exists():
            return [export.path]
        if table in self._loaded:
            return self._loaded.folders(table)
        raise SourceError(f"The raw table {table} is missing from {self._folder.path}")
