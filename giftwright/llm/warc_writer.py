"""Write web pages to gzipped WARC files, deduplicating payloads with revisit records."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, sha1, struct, unhex

from giftwright.llm.tasks import prepare_workers
from giftwright.llm.warc_records import (
    encode_member,
    encode_headers,
    open_location,
    payload_digest,
)
from giftwright.operators.grouping import aggregate
from giftwright.operators.joins import lookup
from giftwright.sources.files import Location
from giftwright.sources.scratch import materialize

# WARC extension fields that link records to their source rows.
PAGE_ID_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"

# The standard WARC profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI without percent-encoding.
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def write_warc(
    df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page, one file per task, and return the number of records.

    Among pages with identical payloads, the one with the largest ID is written as a ``response``
    and the rest as ``revisit`` records that refer to it. Each file is written to a temporary path
    and renamed when complete, so failed or retried tasks leave no partial or duplicate archives.

    Args:
        df: Pages with ``page_id``, ``url`` and ``html``; other columns are ignored. Null HTML
            becomes an empty payload, a null URL becomes ``about:blank``, and a null ID sorts
            lowest. Duplicate rows produce duplicate records. Empty input creates an empty directory.
        output_dir: A directory accessible to all executors. Must not already exist.
        min_revisit_bytes: Payloads smaller than this are always written in full.
        captured_at: The capture timestamp of the records. Defaults to the current time.
    """
    spark = df.sparkSession
    destination = Location(spark, output_dir)
    if destination.exists():
        raise FileExistsError(output_dir)
    uri = destination.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    fs, path = open_location(uri)
    fs.create_dir(path)

    html = coalesce("html", lit(""))
    entry = struct("page_id", "url", unhex(sha1(html)).alias("digest"))
    entries_df = df.select(entry.alias("entry"), html.cast("binary").alias("payload"))
    revisits_df = materialize(
        _find_revisits(entries_df.filter(length("payload") >= min_revisit_bytes))
    )
    records_df = lookup(entries_df, revisits_df, "entry").select(
        "entry", "payload", "original"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page_record(date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        yield pa.record_batch({"records": [_write_file(uri, members)]})

    prepare_workers(spark)
    return (
        records_df.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _find_revisits(entries_df: DataFrame) -> DataFrame:
    """Map each distinct ``entry`` with a duplicate payload to the ``original`` that stores it."""
    digests_df = entries_df.select("entry", "entry.digest")
    groups_df = aggregate(
        digests_df, ["digest"], original=F.max("entry"), pages=count("*")
    )
    duplicates_df = lookup(digests_df, groups_df.filter("pages > 1"), "digest", "inner")
    return (
        duplicates_df.filter("entry != original").select("entry", "original").distinct()
    )


def _write_file(output_dir: str, members: Iterator[bytes]) -> int:
    first_member = next(members, None)
    if first_member is None:
        return 0
    fs, path = open_location(output_dir)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    n_records = 0
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        for member in chain([first_member], members):
            file.write(member)
            n_records += 1
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    return n_records


def _encode_page_record(
    date: str, entry: dict[str, Any], payload: bytes, original: dict[str, Any] | None
) -> bytes:
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, entry),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(entry),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        PAGE_ID_FIELD: entry["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header_bytes = encode_headers("HTTP/1.1 200 OK", http_headers)
    if not original:
        return encode_member(warc_headers, http_header_bytes + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_ID_FIELD: original["page_id"],
    }
    return encode_member(warc_headers | revisit_headers, http_header_bytes)


def _record_id(date: str, entry: dict[str, Any]) -> str:
    record_key = f"{date} {entry['page_id']} {entry['url']} {entry['digest'].hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _target_uri(entry: dict[str, Any]) -> str:
    return quote(entry["url"] or "about:blank", safe=_URI_PUNCTUATION)
