"""Tests for content-defined chunking and fingerprint containment."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from giftwright.llm import fingerprints
from giftwright.llm.arrays import to_utf8_bytes
from giftwright.llm.fingerprints import (
    fingerprint_to_hex,
    find_chunk_boundaries,
    containment,
    with_fingerprints,
)
from tests.comparing import assert_rows, collect_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_prose


def chunk_byte_by_byte(data):
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(fingerprints.GEAR_TABLE[byte])) % 2**16
        size = end - start
        is_below_target = size < fingerprints.TARGET_CHUNK_BYTES
        bits = (
            fingerprints.STRICT_MASK_BITS
            if is_below_target
            else fingerprints.LOOSE_MASK_BITS
        )
        is_boundary = (
            size >= fingerprints.MIN_CHUNK_BYTES and rolling_hash >> (16 - bits) == 0
        )
        if is_boundary or size == fingerprints.MAX_CHUNK_BYTES or end == len(data):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def test_chunks_match_reference_implementation():
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, make_prose(3000, 0), make_prose(9, 1)]
    ]
    texts.append(random.Random(0).randbytes(5000))
    data, offsets = to_utf8_bytes(pa.array(texts))
    actual = [
        data[start:end].tobytes()
        for start, end in pairwise(find_chunk_boundaries(data, offsets))
    ]
    assert actual == [chunk for text in texts for chunk in chunk_byte_by_byte(text)]


def test_containment_is_fraction_of_bytes_in_shared_chunks(spark):
    text = make_prose(50_000, 1)
    other = make_prose(500, 2)
    pairs = {
        "equal": (text, text, 1),
        "shifted": (text, "A few new words. " + text, 1),
        "part of": (other, text + other + text, 1),
        "half of it": (text, text[: len(text) // 2] + other, 0.5),
        "unrelated": (other, text, 0),
        "both empty": (None, "", 1),
        "from empty": ("", other, 0),
        "in empty": (other, None, 0),
    }
    df = spark.createDataFrame(
        [(name, *p[:2]) for name, p in pairs.items()], ["name", "a", "b"]
    )
    fingerprinted = with_fingerprints(
        df.withColumn("one", lit("extra")), {"one": "a", "other": "b"}
    )
    metrics = [
        containment("one", "other"),
        fingerprint_to_hex("one") == fingerprint_to_hex("other"),
    ]
    actual = collect_by_key(
        fingerprinted.select("name", *metrics).toDF("name", "share", "is_equal"), "name"
    )
    for name, (part, whole, expected_containment) in pairs.items():
        assert actual[name]["share"] == pytest.approx(expected_containment, abs=0.06)
        assert actual[name]["is_equal"] == ((part or "") == (whole or ""))
        if part and whole:
            part_chunks, whole_chunks = (
                set(chunk_byte_by_byte(t.encode())) for t in (part, whole)
            )
            assert actual[name]["share"] == sum(
                map(len, part_chunks & whole_chunks)
            ) / sum(map(len, part_chunks))


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    for rows in ([(None, "short"), (None, "short")], []):
        fingerprinted = with_fingerprints(
            documents(spark, rows), {"fingerprint": "text"}
        )
        assert_rows(
            fingerprinted.select("doc_id", F.size("fingerprint")),
            *[(None, 1)] * len(rows),
        )
