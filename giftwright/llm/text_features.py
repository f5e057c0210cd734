"""Surface-level text features that are comparable across whitespace-delimited languages."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from giftwright.llm.arrays import row_sums
from giftwright.llm.shingles import build_shingle_sets, hash_words

FEATURES = (
    "upper_case_letters",
    "digits",
    "line_breaks",
    "punctuation",
    "symbols",
    "runs_of_signs",
    "words_starting_with_a_sign",
    "words_ending_in_a_sign",
    "words_per_character",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_word_quadruples",
)

_LOWER, _UPPER, _DIGIT, _SPACE, _BREAK, _PUNCTUATION, _SYMBOL = _CLASSES = range(7)
_SPECIAL_CHAR_CLASSES = [_PUNCTUATION, _SYMBOL]
_WHITESPACE_CLASSES = [_SPACE, _BREAK]
_WORD_CLASSES = [_LOWER, _UPPER, _DIGIT, *_SPECIAL_CHAR_CLASSES]
_PROSE_PUNCTUATION = ".,;:!?'\"()-¡¿«»–—‘’“”„…、。"


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per full text. Null or empty texts yield all zeros.

    Each feature is the square root of a ratio, so rare patterns remain detectable in long texts.
    """
    bigram_counts = np.stack(
        [_count_class_bigrams(text or "") for text in texts.to_pylist()]
    )

    def count_bigrams(
        first: range | list[int], second: range | list[int]
    ) -> np.ndarray:
        return bigram_counts[:, first][:, :, second].sum(axis=(1, 2))

    hashes, offsets = hash_words(texts)
    n_chars = count_bigrams(_CLASSES, _CLASSES)
    n_words = count_bigrams(_WHITESPACE_CLASSES, _WORD_CLASSES)

    def count_duplicate_ngrams(n: int) -> tuple[np.ndarray, np.ndarray]:
        n_distinct = np.array(
            [len(row) for row in build_shingle_sets(hashes, offsets, n)]
        )
        n_total = np.maximum(np.diff(offsets) - n + 1, n_distinct)
        return n_total - n_distinct, n_total

    ratios = [
        (count_bigrams([_UPPER], [_UPPER]), count_bigrams(_CLASSES, [_LOWER, _UPPER])),
        (count_bigrams(_CLASSES, [_DIGIT]), n_chars),
        (count_bigrams(_CLASSES, [_BREAK]), n_chars),
        (count_bigrams(_CLASSES, [_PUNCTUATION]), n_chars),
        (count_bigrams(_CLASSES, [_SYMBOL]), n_chars),
        (count_bigrams(_SPECIAL_CHAR_CLASSES, _SPECIAL_CHAR_CLASSES), n_chars),
        (count_bigrams(_WHITESPACE_CLASSES, _SPECIAL_CHAR_CLASSES), n_words),
        (count_bigrams(_SPECIAL_CHAR_CLASSES, _WHITESPACE_CLASSES), n_words),
        (n_words, n_chars),
        (_count_repeated_words(hashes, offsets), n_words),
        count_duplicate_ngrams(2),
        count_duplicate_ngrams(4),
    ]
    return np.sqrt(
        np.stack([count / np.maximum(total, 1) for count, total in ratios], axis=1)
    )


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that repeat the immediately preceding word."""
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[offsets] = False
    return row_sums(is_repeat, offsets)


def _count_class_bigrams(text: str) -> np.ndarray:
    """Count character-class bigrams after padding the text with a space on each side."""
    class_lookup = _character_classes()
    size = len(_CLASSES)
    classes = class_lookup.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    return np.bincount(classes[:-1] * size + classes[1:], minlength=size**2).reshape(
        size, size
    )


@cache
def _character_classes() -> np.ndarray:
    """Build a class lookup table for the Unicode BMP. Higher code points count as symbols."""

    def classify_char(char: str) -> int:
        if char.isspace():
            return _BREAK if char == "\n" else _SPACE
        if unicodedata.category(char)[0] in "LM":
            return _UPPER if char.isupper() else _LOWER
        if char.isnumeric():
            return _DIGIT
        return _PUNCTUATION if char in _PROSE_PUNCTUATION else _SYMBOL

    return np.array(
        [classify_char(chr(code_point)) for code_point in range(2**16)], np.uint8
    )
