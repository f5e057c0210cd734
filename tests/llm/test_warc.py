"""Tests that WARC records round-trip and are read exactly once for any byte range split."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from giftwright.llm.warc_reader import read_warc, records_in_range
from giftwright.llm.warc_records import GZIP_MAGIC, encode_member
from giftwright.llm.warc_writer import write_warc
from tests.comparing import assert_rows, records
from tests.llm.corpora import make_prose

PAGES_SCHEMA = "page_id long, url string, html string"


def resource(payload):
    """Gzip a resource record using stored blocks, as deflate does for incompressible payloads."""
    record = gzip.decompress(encode_member({"WARC-Type": "resource"}, payload))
    return gzip.compress(record, compresslevel=0)


def read_in_ranges(path, range_bytes):
    """Read a file in byte ranges and return (range start, offset, type, payload) per record."""
    file_size = path.stat().st_size
    return [
        (start, row[1], row[3], row[6])
        for start in range(0, file_size, range_bytes)
        for row in records_in_range(
            str(path), start, min(start + range_bytes, file_size)
        )
    ]


@pytest.mark.parametrize("range_bytes", [997, 30_000, 10**7])
def test_record_is_read_by_range_containing_its_start_offset(tmp_path, range_bytes):
    rng = random.Random(0)
    nested_archive = b"".join(resource(rng.randbytes(2000)) for _ in range(60))
    fake_gzip_members = b"".join(GZIP_MAGIC + rng.randbytes(500) for _ in range(40))
    payloads = [rng.randbytes(rng.randrange(3000)) for _ in range(60)]
    payloads[10:10] = [
        nested_archive,
        b"",
        fake_gzip_members,
        gzip.compress(rng.randbytes(5000)),
    ]
    (path := tmp_path / "a b%20.warc.gz").write_bytes(
        b"".join(map(resource, [*payloads, nested_archive]))
    )
    assert nested_archive[3000:9000] in path.read_bytes()

    actual = read_in_ranges(path, range_bytes)
    assert [payload for *_, payload in actual] == [*payloads, nested_archive]
    assert all(start <= offset < start + range_bytes for start, offset, *_ in actual)


def test_ranges_may_end_at_any_byte(tmp_path):
    (path := tmp_path / "small.warc.gz").write_bytes(
        b"".join(map(resource, [b"a", b"b", b"c"]))
    )
    assert [payload for *_, payload in read_in_ranges(path, 1)] == [b"a", b"b", b"c"]


@pytest.mark.parametrize("range_bytes", [1500, 50_000, 10**7])
def test_corrupt_records_are_reported_without_losing_valid_records(
    tmp_path, range_bytes
):
    payloads = [random.Random(seed).randbytes(2000) for seed in range(150)]
    members = list(map(resource, payloads))
    # Simulate corruption: overwrite bytes in one gzip member and truncate the file.
    members[70] = members[70][:900] + bytes(50) + members[70][950:]
    (path := tmp_path / "damaged.warc.gz").write_bytes(b"".join(members)[:-100])
    expected = [("resource", payload) for payload in payloads]
    expected[70] = expected[-1] = ("damaged", None)
    assert [row[2:] for row in read_in_ranges(path, range_bytes)] == expected


def test_pages_round_trip(spark, tmp_path, no_broadcast):
    long_text = make_prose(40_000, 0)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (1, "https://a.example/", long_text, 3),
        (3, "https://b.example/", long_text, None),
        (2, None, long_text, 3),
        (None, "https://c.example/", long_text, 3),
        (2, None, long_text, 3),
        (4, "https://d.example/\r\nWARC-Type: x", warc_like_text, None),
        (5, "https://e.example/", None, None),
        (6, "https://f.example/", "", None),
        *(
            (n, f"https://g.example/{n}", "hot", None if n == 99 else 99)
            for n in range(7, 100)
        ),
    ]
    pages_df = spark.createDataFrame(
        [row[:3] for row in rows], PAGES_SCHEMA
    ).withColumn("entry", lit(0))
    assert write_warc(
        pages_df, output_dir := str(tmp_path / "archives"), min_revisit_bytes=1
    ) == len(rows)

    def build_expected_row(page_id, _, html, refers_to_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if refers_to_id else ("response", payload)
        )
        return page_id, refers_to_id, record_type, stored_payload, len(payload), digest

    warc_df = read_warc(spark, output_dir, range_bytes=5000).cache()
    id_exprs = [f"bigint(headers['warc{part}-page-id'])" for part in ("", "-refers-to")]
    assert_rows(
        warc_df.selectExpr(
            *id_exprs, "record_type", "payload", "payload_bytes", "payload_digest"
        ),
        *(build_expected_row(*row) for row in rows),
    )
    headers = [dict(row["headers"]) for row in records(warc_df)]
    response_ids = {
        h["warc-record-id"] for h in headers if h["warc-type"] == "response"
    }
    assert {
        h["warc-refers-to"] for h in headers if h["warc-type"] == "revisit"
    } < response_ids
    for file in (tmp_path / "archives").iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    spark, tmp_path
):
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert write_warc(empty_df, output_dir := str(tmp_path / "archives")) == 0
    assert_rows(read_warc(spark, output_dir))
    with pytest.raises(FileExistsError):
        write_warc(empty_df, output_dir)
