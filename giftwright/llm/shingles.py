"""Word and n-gram (shingle) hashing. Text is lowercased and split on whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from giftwright.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, concat_ranges


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes as a ragged array (values, offsets). Null texts have no words."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64)[
        encoded.indices.to_numpy()
    ]
    is_word = hashes != xxh3_64_intdigest(b"")
    return hashes[is_word], counts_to_offsets(is_word)[words.offsets.to_numpy()]


def build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each row's word n-grams.

    A row with fewer than ``n`` words yields one shingle of all its words. An empty row yields none.
    """
    lengths = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n), 0)
    rolling_hashes = padded[:-n].copy()
    for shift in range(1, n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift - n]
    counts = np.maximum(lengths - n + 1, lengths > 0)
    hashes = mix64(
        rolling_hashes[
            concat_ranges(offsets[:-1] + n * np.arange(len(lengths)), counts)
        ]
    )
    return [
        _sorted_distinct(row)
        for row in np.split(hashes, counts_to_offsets(counts)[1:-1])
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
