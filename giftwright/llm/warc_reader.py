"""Read gzipped WARC files in parallel by byte range, without an index.

Each task scans its range for the gzip magic bytes and validates each match by decoding the record
at that offset. False positives are still possible: deflate stores incompressible data verbatim, so
an archive nested in a payload also exposes complete gzip members. A stored block is smaller than
64 KiB, so a match is only accepted as a *sync point* if consecutive valid members span at least
that many bytes or reach the end of the file.

A task reads from the first sync point in its range up to the first sync point past it. In an intact
file every record is a sync point, so a task reads exactly the records that start in its range.
Records just before a corrupt region are not sync points and are read by the task that reaches them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from giftwright.llm.tasks import map_rows
from giftwright.llm.warc_records import ArchiveFile, open_location

RANGE_BYTES = 4 * 2**20
TASK_BYTES = 128 * 2**20

_STORED_BLOCK_BYTES = 2**16
_RECORD_COLUMNS = """
    path string, offset long, length long, record_type string, url string,
    headers map<string, string>, payload binary, payload_bytes long, payload_digest string
"""


def read_warc(
    spark: SparkSession, input_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``input_dir`` into a DataFrame with one row per record.

    The result is empty if there are no files, and does not depend on ``range_bytes``. Each task
    holds one record in memory at a time.

    Returns:
        ``path``, ``offset`` and ``length`` of the gzip member; ``record_type``, ``url`` and all
        ``headers`` keyed by lowercase name; the ``payload`` after any HTTP headers, with its
        ``payload_bytes`` and Base32 SHA-1 ``payload_digest``. A revisit record has a null payload
        and the length and digest of the original. Each unreadable byte range produces one row of
        type ``damaged``.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files_df = reader.load(input_dir).select("path", "length").filter("length > 0")
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges_df = files_df.withColumn("start", explode(start_offsets)).select(
        "path", "start", least(col("start") + range_bytes, "length").alias("end")
    )
    return map_rows(
        ranges_df.repartition(n_partitions), records_in_range, _RECORD_COLUMNS
    )


def records_in_range(path: str, start: int, end: int) -> Iterator[tuple]:
    """Yield the :func:`read_warc` rows assigned to one byte range."""
    fs, fs_path = open_location(path)
    with fs.open_input_file(fs_path) as file:
        archive = ArchiveFile(file)
        offset = _find_next_sync_point(archive, start, end) if start else 0
        if offset >= end:
            return
        while offset < end or not _is_sync_point(archive, offset):
            if member := archive.member(offset):
                record, next_offset = member
                warc_type, url = record.headers.get("warc-type"), record.headers.get(
                    "warc-target-uri"
                )
                yield path, offset, next_offset - offset, warc_type, url, record.headers, *record.payload()
            else:
                next_offset = _find_next_sync_point(archive, offset + 1, archive.size)
                yield path, offset, next_offset - offset, "damaged", None, None, None, None, None
            offset = next_offset


def _find_next_sync_point(archive: ArchiveFile, start: int, stop: int) -> int:
    """Return the first sync point in ``[start, stop)``, or ``stop`` if there is none."""
    while (candidate := archive.next_magic(start, stop)) is not None:
        if _is_sync_point(archive, candidate):
            return candidate
        start = candidate + 1
    return stop


def _is_sync_point(archive: ArchiveFile, offset: int) -> bool:
    lookahead_end = min(offset + _STORED_BLOCK_BYTES, archive.size)
    while offset < lookahead_end:
        if not (member := archive.member(offset)):
            return False
        _, offset = member
    return True
