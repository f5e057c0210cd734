"""Shared streaming utilities: the file source and an idempotent micro-batch sink.

No job uses a watermark, because rows can arrive months late and must still be counted.
Deduplication state is therefore unbounded, and is kept on disk in RocksDB.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from giftwright.session import configure, temporary_options
from giftwright.settings import Settings
from giftwright.sources.schemas import raw_schema, require_columns
from giftwright.sources.scratch import scratch_scope
from giftwright.sources.warehouse import Transaction, Warehouse

# Limit the micro-batch size to bound the work per trigger, regardless of the file backlog.
DEFAULT_MICRO_BATCH_BYTES = 8 * 2**30

STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count would cost an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing speeds up commits, but only suits long-running jobs: snapshots are created
# in the background, so a short-lived job would replay the whole changelog on every start.
CHANGELOG_OPTIONS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    portion_bytes: int = DEFAULT_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's Parquet exports from a landing folder using its declared schema.

    If the folder already contains files, one of them is checked for missing columns.
    """
    try:
        require_columns(
            table, spark.read.parquet(folder, recursiveFileLookup=True).columns, folder
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = configure(spark).readStream.option("maxBytesPerTrigger", portion_bytes)
    return reader.schema(raw_schema(table)).parquet(folder, recursiveFileLookup=True)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key in a stream, no matter how late duplicates arrive.

    Streaming deduplication has no map-side combine, so a hot key would send all of its rows to one
    task. To limit this skew, each Arrow record batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def write_micro_batches(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
    fixed: Settings | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must write ``table``.

    The micro-batch ID is committed atomically with the data. When Spark replays the last
    micro-batch after a crash, the ID shows whether it has already been committed.

    Args:
        df: The streaming DataFrame.
        warehouse: Holds the tables and the query's checkpoint.
        table: The job's main output table.
        write_batch: Writes one micro-batch, evaluating it once.
        output_mode: Spark's output mode.
        interval: Processing-time trigger interval. If omitted, the job processes all available
            files and stops.
        fixed: Settings that the stored totals depend on, which must not change across restarts.
    """
    last_tag = warehouse.tag(table)
    if table in warehouse and "portion" not in last_tag:
        raise ValueError(f"{table} in {warehouse.root} belongs to a batch job")
    fixed_settings = fixed.to_dict() if fixed else None
    if last_tag and last_tag.get("basis") != fixed_settings:
        raise ValueError(
            f"{table} in {warehouse.root} was begun with other settings: {last_tag}"
        )

    def process_batch(portion: DataFrame, micro_batch_id: int) -> None:
        committed_id = warehouse.tag(table).get("portion", -1)
        if micro_batch_id not in (committed_id, committed_id + 1):
            raise RuntimeError(
                f"{table} is at portion {committed_id}, but its checkpoint at {micro_batch_id}"
            )
        if micro_batch_id == committed_id:
            # A replayed micro-batch must still be consumed for Spark to commit the state store.
            portion.write.format("noop").mode("append").save()
            return
        with (
            scratch_scope(),
            _rebind_to_session(warehouse.spark, portion) as micro_batch_df,
            warehouse.transaction(
                {"portion": micro_batch_id, "basis": fixed_settings}
            ) as transaction,
        ):
            write_batch(transaction, micro_batch_df)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(
        warehouse.spark, writer, f"{warehouse.root}/_streams/{table}", interval
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query under a lock, since it copies state store options from the shared session."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    options = STATE_OPTIONS | CHANGELOG_OPTIONS if interval else STATE_OPTIONS
    with _QUERY_START_LOCK, temporary_options(spark, options):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


@contextmanager
def _rebind_to_session(spark: SparkSession, portion: DataFrame) -> Iterator[DataFrame]:
    """Yield the micro-batch in the main session, since a stateful query's session disables AQE."""
    view = f"portion_{uuid.uuid4().hex}"
    portion.createGlobalTempView(view)
    try:
        yield spark.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
