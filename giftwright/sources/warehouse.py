"""A warehouse of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new data, so a failed job loses the table.
Here every write goes to a new folder, and a small catalog file, committed last, lists the folders
that make up each table::

    <root>/<table>/<id>/part-*.parquet
    <root>/_catalog/0000000007.json

New reads only use folders listed in the latest catalog. Nothing is deleted, so concurrent readers
are safe; :meth:`Warehouse.unused_folders` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.types import StructType

from giftwright.operators.joins import anti_join
from giftwright.session import configure, shuffle_partitions, scale_shuffle_partitions
from giftwright.sources.buckets import read_buckets, write_buckets
from giftwright.sources.files import Location
from giftwright.sources.scratch import scratch_folder

# Small appends are compacted once a table has this many small folders.
MAX_SMALL_FOLDERS = 8
SMALL_FOLDER_BYTES = 128 * 2**20
# Every table version stays on disk, so use strong compression unless the session sets a codec.
DEFAULT_CODEC = "zstd"

# Maps each folder path, relative to the root, to its size in bytes.
FolderSizes = dict[str, int]

_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. No changes were applied, so the job is safe to retry."""


@dataclass(frozen=True)
class _CatalogEntry:
    """A table's schema, bucketing, data folders and commit metadata (``tag``)."""

    schema: dict[str, Any]
    bucket_by: str | None
    buckets: int
    folders: FolderSizes = field(default_factory=dict)
    tag: dict[str, Any] = field(default_factory=dict)

    def dealt(self, rows: DataFrame) -> DataFrame:
        return (
            rows.repartition(self.buckets, self.bucket_by) if self.bucket_by else rows
        )


class Snapshot:
    """A point-in-time view of all tables."""

    def __init__(
        self, spark: SparkSession, root: str, tables: dict[str, _CatalogEntry]
    ) -> None:
        self._spark = spark
        self._root = Location(spark, root)
        self.tables = dict(tables)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table as a plain scan, isolated from later writes."""
        if name not in self:
            raise LookupError(f"There is no table {name} in {self._root.path}")
        return self._scan(self.tables[name], self.tables[name].folders)

    def tag(self, name: str) -> dict[str, Any]:
        """Return a table's commit metadata, or an empty dict if the table does not exist."""
        return self.tables[name].tag if name in self else {}

    def _scan(self, entry: _CatalogEntry, folders: FolderSizes) -> DataFrame:
        scale_shuffle_partitions(self._spark, sum(folders.values()))
        schema = StructType.fromJson(entry.schema)
        if entry.bucket_by:
            glob = f"{self._root.uri}/{{{','.join(folders)}}}"
            return read_buckets(
                self._spark, glob, schema, entry.bucket_by, entry.buckets
            )
        return self._spark.read.schema(schema).parquet(
            *(f"{self._root.path}/{f}" for f in folders)
        )


class Transaction(Snapshot):
    """A set of writes, visible immediately within the transaction and to others after commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, _CatalogEntry],
        tag: dict[str, Any],
    ) -> None:
        super().__init__(spark, root, tables)
        self._tag = tag
        self.written: dict[str, _CatalogEntry] = {}

    def replace(
        self, name: str, rows: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table, optionally bucketed by a column, and read it back."""
        entry = _CatalogEntry(
            rows.schema.jsonValue(), bucket_by, shuffle_partitions(self._spark)
        )
        self._record(name, entry, self._write(name, entry, entry.dealt(rows)))
        return self.read(name)

    def append(
        self, name: str, rows: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        """Append to a table, creating it if needed, and read back the appended rows."""
        if name not in self:
            return self.replace(name, rows, bucket_by)
        entry = self._matching_entry(name, rows)
        new_folders = self._write(name, entry, entry.dealt(rows))
        folders = entry.folders | new_folders
        small = {
            folder: size
            for folder, size in folders.items()
            if size < SMALL_FOLDER_BYTES
        }
        if len(small) >= MAX_SMALL_FOLDERS:
            large = {
                folder: size for folder, size in folders.items() if folder not in small
            }
            folders = large | self._write(name, entry, self._scan(entry, small))
        self._record(name, entry, folders)
        return self._scan(entry, new_folders)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: str | Sequence[str],
        delete_if: Column | None = None,
    ) -> None:
        """Upsert ``rows`` by rewriting the table, using null-safe key matching.

        Tables that grow with data volume are bucketed by a single-column key, so unchanged rows
        are copied without a shuffle. ``rows`` is evaluated more than once.
        """
        new_df = rows if delete_if is None else rows.filter(~delete_if.eqNullSafe(True))
        if name not in self:
            self.replace(name, new_df, key if isinstance(key, str) else None)
            return
        entry = self._matching_entry(name, rows)
        target_df = self.read(name)
        if isinstance(key, str):
            null_key_df = anti_join(
                target_df.filter(isnull(key)), rows.filter(isnull(key)), [key]
            )
            unchanged_df = target_df.filter(isnotnull(key)).join(rows, key, "left_anti")
            new_df = new_df.unionByName(null_key_df)
        else:
            unchanged_df = anti_join(target_df, rows, key)
        self._record(
            name,
            entry,
            self._write(name, entry, unchanged_df.unionByName(entry.dealt(new_df))),
        )

    def withhold(self, names: Iterable[str]) -> None:
        """Exclude the writes to these tables from the commit."""
        for name in names:
            del self.written[name]

    def _matching_entry(self, name: str, rows: DataFrame) -> _CatalogEntry:
        entry = self.tables[name]
        table_dtypes = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(entry.schema)
        }
        if dict(rows.dtypes) != table_dtypes:
            raise ValueError(
                f"{name} has the columns {table_dtypes}, not {dict(rows.dtypes)}"
            )
        return entry

    def _write(self, name: str, entry: _CatalogEntry, rows: DataFrame) -> FolderSizes:
        location = self._root / (folder := f"{name}/{uuid.uuid4().hex}")
        codec = self._spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        if entry.bucket_by:
            write_buckets(rows, location.uri, entry.bucket_by, entry.buckets, codec)
        else:
            rows.write.parquet(location.path, compression=codec)
        return {folder: location.size()}

    def _record(self, name: str, entry: _CatalogEntry, folders: FolderSizes) -> None:
        self.tables[name] = self.written[name] = replace(
            entry, folders=folders, tag=self._tag
        )


class Warehouse:
    """The tables under ``root``; without one, a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = configure(spark)
        self.root = str(root or scratch_folder(spark, "warehouse")).rstrip("/")

    def __contains__(self, name: str) -> bool:
        return name in self.snapshot()

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.root, self._newest_catalog()[1])

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def tag(self, name: str) -> dict[str, Any]:
        """Return the metadata of a table's latest commit."""
        return self.snapshot().tag(name)

    def replace(
        self, name: str, rows: DataFrame, tag: dict[str, Any] | None = None
    ) -> DataFrame:
        """Create or overwrite a single table and read it back."""
        with self.transaction(tag) as transaction:
            return transaction.replace(name, rows)

    @contextmanager
    def transaction(self, tag: dict[str, Any] | None = None) -> Iterator[Transaction]:
        """Commit all writes in a ``with`` block atomically, or none if the block raises."""
        initial = self.snapshot().tables
        transaction = Transaction(self.spark, self.root, initial, tag or {})
        yield transaction
        written = transaction.written
        with _COMMIT_LOCK:
            version, current = self._newest_catalog()
            catalog = {
                name: asdict(entry) for name, entry in (current | written).items()
            }
            next_catalog_file = self._catalog(version + 1)
            no_conflicts = all(
                current.get(name) == initial.get(name) for name in written
            )
            if not (no_conflicts and next_catalog_file.publish(json.dumps(catalog))):
                raise ConcurrentWriteError(
                    f"{self.root} changed while writing {sorted(written)}"
                )

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name for ``spark.sql``."""
        snapshot = self.snapshot()
        for name in snapshot.tables:
            snapshot.read(name).createOrReplaceTempView(name)

    def folders(self, name: str) -> list[str]:
        """List a table's Parquet folders so that external tools can read them."""
        return [
            f"{self.root}/{folder}" for folder in self.snapshot().tables[name].folders
        ]

    def unused_folders(self) -> list[str]:
        """List folders from old versions and uncommitted writes, including writes in progress."""
        return [
            f"{self.root}/{name}/{folder}"
            for name, entry in self.snapshot().tables.items()
            for folder in Location(self.spark, f"{self.root}/{name}").names()
            if f"{name}/{folder}" not in entry.folders
        ]

    def _catalog(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_catalog/{version:010d}.json")

    def _newest_catalog(self) -> tuple[int, dict[str, _CatalogEntry]]:
        """Return the latest catalog version and its entries.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, step = 0, 1
        while step:
            exists = self._catalog(version + step).exists()
            version, step = (
                (version + step, 2 * step) if exists else (version, step // 2)
            )
        catalog = json.loads(self._catalog(version).read_text()) if version else {}
        return version, {
            name: _CatalogEntry(**entry) for name, entry in catalog.items()
        }
