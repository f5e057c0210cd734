"""Helpers for running Python functions on size-limited Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, starmap
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from giftwright.sources.files import Location
from giftwright.sources.scratch import scratch_folder

T = TypeVar("T")

# Limits worker memory: the vectorized code uses tens of bytes per byte of input text.
BATCH_BYTES = 4 * 2**20

_PACKAGE = Path(__file__).parents[1]
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit and ship this package to the Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    if spark.sparkContext in _PREPARED_CONTEXTS or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    zip_location = Location(spark, f"{scratch_folder(spark, 'code')}.zip")
    zip_location.publish(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.uri)
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_bytes``. It must return columns keyed by name."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_rows = len(batch) // max(1, round(batch.nbytes / batch_bytes)) + 1
            for start in range(0, len(batch), slice_rows):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(start, slice_rows)), arrow_schema
                )

    return df.mapInArrow(process_partition, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``func`` as tuples."""
    prepare_workers(df.sparkSession)
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for output_rows in _iter_batches(func(input_rows)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, struct_type))

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing one positional argument per column."""
    return map_partitions(
        df, lambda rows: chain.from_iterable(starmap(func, rows)), schema
    )


def broadcast_factory(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter that calls ``factory(*args)`` once per worker and caches it across tasks.

    The arguments are broadcast, so their size must not grow with the data.
    """
    broadcast = spark.sparkContext.broadcast(_LazyFactory(factory, args))
    return lambda: broadcast.value.built


@dataclass
class _LazyFactory:
    build: Callable[..., Any]
    arguments: tuple

    @cached_property
    def built(self) -> Any:
        return self.build(*self.arguments)


def _iter_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size_bytes = [], 0
    for row in rows:
        batch.append(row)
        size_bytes += sum(
            len(value) + 8 if isinstance(value, str | bytes) else 8 for value in row
        )
        if size_bytes >= BATCH_BYTES:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch
