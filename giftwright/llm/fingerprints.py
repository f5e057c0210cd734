"""Document fingerprinting with content-defined chunking.

A rolling gear hash selects chunk boundaries (Xia et al., "FastCDC", 2016). Boundaries depend only
on the immediately preceding bytes, so an edit changes only the chunks it touches, even if it shifts
the others. A *fingerprint* is the sorted set of a text's chunks, each encoded as a long: a 56-bit
digest followed by the chunk length minus one in 8 bits.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    lit,
    lpad,
    size,
    transform,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from giftwright.llm.arrays import GOLDEN_GAMMA, mix64, to_utf8_bytes
from giftwright.llm.tasks import prepare_workers

# Chunk sizes in bytes. The hash window is 16 bytes, so it never reaches into the previous chunk.
MIN_CHUNK_BYTES = 16
TARGET_CHUNK_BYTES = 48
MAX_CHUNK_BYTES = 256
# Normalized chunking: the number of leading zero hash bits required to end a chunk below the
# target size (strict) and at or above it (loose).
STRICT_MASK_BITS = 6
LOOSE_MASK_BITS = 4

_LENGTH_MASK = MAX_CHUNK_BYTES - 1
_HASH_BITS = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)


def with_fingerprints(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add full-text fingerprint columns. ``columns`` maps each output name to a text column.

    Equal texts have equal fingerprints, and null or empty text has an empty one. All rows and
    columns are preserved, except that a column with an output's name is replaced. Does not shuffle.
    """
    prepare_workers(df.sparkSession)
    fingerprint_udf = arrow_udf(_compute_fingerprints, "array<long>")
    return df.withColumns(
        {name: fingerprint_udf(text_col) for name, text_col in columns.items()}
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the length-weighted fraction of ``query`` chunks that also occur in ``reference``.

    An empty fingerprint scores 1 against an empty one and 0 against any other.
    """
    shared_fraction = try_divide(
        _total_chunk_bytes(array_intersect(query, reference)), _total_chunk_bytes(query)
    )
    return when(size(query) == 0, (size(reference) == 0).cast("double")).otherwise(
        shared_fraction
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string of 16 hexadecimal digits per chunk."""
    return array_join(
        transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
    )


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk boundary offsets of a ragged byte array, vectorized across rows."""
    rolling_hash = GEAR_TABLE[data]
    for window in (1, 2, 4, 8):
        rolling_hash[window:] += rolling_hash[:-window] << window
    strict_cuts, loose_cuts = (
        np.append(
            np.flatnonzero(rolling_hash < 1 << (_HASH_BITS - bits)) + 1,
            len(data) + MAX_CHUNK_BYTES,
        )
        for bits in (STRICT_MASK_BITS, LOOSE_MASK_BITS)
    )
    boundaries = [offsets]
    start, end = offsets[:-1], offsets[1:]
    while len(start):
        next_strict = strict_cuts[strict_cuts.searchsorted(start + MIN_CHUNK_BYTES)]
        next_loose = np.minimum(
            loose_cuts[loose_cuts.searchsorted(start + TARGET_CHUNK_BYTES)],
            start + MAX_CHUNK_BYTES,
        )
        cut = np.where(
            next_strict < start + TARGET_CHUNK_BYTES, next_strict, next_loose
        )
        start, end = cut[cut < end], end[cut < end]
        boundaries.append(start)
    return np.unique(np.concatenate(boundaries))


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = to_utf8_bytes(texts)
    boundaries = find_chunk_boundaries(data, offsets)
    content = data.tobytes()
    digests = [
        xxh3_64_intdigest(content[start:end])
        for start, end in pairwise(boundaries.tolist())
    ]
    chunks = (
        np.array(digests, np.uint64).view(np.int64) & ~_LENGTH_MASK
        | np.diff(boundaries) - 1
    )
    chunks_per_text = np.split(chunks, boundaries.searchsorted(offsets[1:-1]))
    return pa.array(map(np.unique, chunks_per_text), pa.list_(pa.int64()))


def _total_chunk_bytes(fingerprint: Column | str) -> Column:
    return aggregate(
        fingerprint,
        lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK) + 1,
    )
