"""Tokenizer loading, and a word cache that avoids re-tokenizing repeated words in a corpus.

A *word* here is a span of text whose boundaries no token crosses. It includes its leading
whitespace, so concatenating the words reproduces the text.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from giftwright.llm.arrays import to_utf8_bytes
from giftwright.sources.files import Location

CACHE_BYTES = 48 * 2**20
SPACE_MARK = "▁"

# The first two UTF-8 bytes of non-ASCII whitespace characters and the SentencePiece space marker.
_TWO_BYTE_SPACES = [0xC285, 0xC2A0]
_THREE_BYTE_SPACE_PREFIXES = [0xE19A, 0xE280, 0xE281, 0xE296, 0xE380]
# Sample text with every kind of word boundary, used to check whether a tokenizer respects them.
_PROBE_TEXT = (
    "One two, three.Four,five...\nSix\n\n 7 8.5\t \n(it's)  é  ! x ́ of the end. \n"
)


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch: a ragged array of indices into ``distinct``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{os.path.abspath(folder)}/{name}"
    )


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file. Executors receive it by broadcast and need no access to the path."""
    return Location(spark, path).read_bytes()


def split_words(texts: pa.Array, whole: bool = False) -> WordBatch:
    """Split texts where a space or newline ends a word, and between a letter and ``.`` or ``,``.

    If ``whole`` is true, each text is treated as one word. Null and empty texts have no words.
    """
    data, offsets = to_utf8_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    if not whole:
        space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        prev3, prev2, prev1 = (
            data.take(space_idx - lag, mode="clip").astype(np.uint16)
            for lag in (3, 2, 1)
        )
        follows_space = (
            (prev1 <= ord(" "))
            | np.isin(prev2 << 8 | prev1, _TWO_BYTE_SPACES)
            | np.isin(prev3 << 8 | prev2, _THREE_BYTE_SPACE_PREFIXES)
        )
        is_start[space_idx[~follows_space]] = True
        punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        prev_lower = data.take(punct_idx - 1, mode="clip") | 0x20
        is_start[punct_idx[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    return _split_at_boundaries(data, offsets, is_start)


def _split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> WordBatch:
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts) - 1, buffers
    ).dictionary_encode()
    return WordBatch(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


class WordCache:
    """Cache of per-word ``compute`` results, limited to ``capacity`` bytes.

    When full, it evicts the newest entries, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._values = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each distinct word, computing it on a cache miss."""
        input_idx = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._values = pa.concat_arrays(
            [self._values, self._compute(new_words.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        values = self._values.take(cache_idx)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._capacity
        ):
            new_size = len(self._words) * 3 // 4
            self._words, self._values = self._words[:new_size], self._values[:new_size]
        return values


class JsonTokenizer:
    """Wrapper for a Hugging Face ``tokenizers`` file, with truncation and padding disabled."""

    def __init__(self, content: bytes) -> None:
        self.library = Tokenizer.from_buffer(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.added = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *self.added, _PROBE_TEXT])
        words = split_words(pa.array([probe]))
        ids_per_word = [
            self._ids(word) for word in words.distinct.take(words.indices).to_pylist()
        ]
        self._spans_words = [
            token for ids in ids_per_word for token in ids
        ] != self._ids(probe)

    def words(self, texts: pa.Array) -> WordBatch:
        """Split texts into segments that can be tokenized independently."""
        return split_words(texts, whole=self._spans_words)

    def _ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece model that replaces its space marker with a plain space."""

    def __init__(self, content: bytes) -> None:
        self.library = model = SentencePieceProcessor(model_proto=content)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(len(model))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self.scores = [model.get_score(piece_id) for piece_id in range(len(model))]
        # A BPE model scores a piece by its negated merge rank, a unigram model by log probability.
        self.has_merge_ranks = all(score.is_integer() for score in self.scores)
        self.byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.has_byte_fallback = all(map(model.is_byte, self.byte_pieces))
        # Lookup table of safe split points, indexed by byte pair: true if the second byte starts
        # a character and no piece contains the pair.
        self._parts = np.arange(2**16) & 0xC0 != 0x80
        byte_pairs = [
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        ]
        self._parts[[first << 8 | second for first, second in byte_pairs]] = False

    def words(self, texts: pa.Array) -> WordBatch:
        """Apply the model's normalization and split texts at boundaries that no piece crosses."""
        normalized = (self.library.normalize(text or "") for text in texts.to_pylist())
        spaced = pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized], pa.large_string()
        )
        data, offsets = to_utf8_bytes(spaced)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._parts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return _split_at_boundaries(data, offsets, is_start)
