"""Count BPE tokens using a heap and a linked list, without materializing token IDs."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from giftwright.llm.arrays import row_sums
from giftwright.llm.tasks import map_batches, broadcast_factory
from giftwright.llm.vocabulary import (
    JsonTokenizer,
    SentencePieceTokenizer,
    WordCache,
    read_tokenizer,
)

# Tokenizer settings that make the library deviate from plain BPE merging.
_UNSUPPORTED_MODEL_SETTINGS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_SETTINGS = ("single_word", "lstrip", "rstrip")


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens in each document's full text, in one scan and without a shuffle.

    Counts match the tokenizer's own library, excluding BOS and EOS tokens. As in those libraries,
    a special token in the text counts as one token with a ``.json`` tokenizer and is treated as
    plain text with a ``.model`` tokenizer.

    Args:
        docs_df: Documents with ``doc_id`` and ``text``; other columns are ignored.
        tokenizer_path: A byte-level BPE ``.json`` file or a SentencePiece BPE ``.model`` file.

    Returns:
        ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row, including duplicate
        rows and null IDs. A null text is treated as empty, with 0 bytes and 0 tokens.
    """
    spark = docs_df.sparkSession
    counter_cls = (
        _SentencePieceCounter
        if tokenizer_path.endswith(".model")
        else _ByteLevelCounter
    )
    get_counter = broadcast_factory(
        spark, counter_cls, read_tokenizer(spark, tokenizer_path)
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        words = get_counter().tokenizer.words(batch["text"])
        tokens_per_word = get_counter().counts(words.distinct).to_numpy()
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": row_sums(tokens_per_word[words.indices], words.offsets),
        }

    n_bytes = coalesce(octet_length("text"), lit(0)).alias("n_bytes")
    texts_df = docs_df.select("doc_id", "text", n_bytes)
    return map_batches(
        texts_df, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def count_bpe_tokens(
    symbols: list[str], get_rank: Callable[[tuple[str, str]], float | None]
) -> int:
    """Apply BPE merges and return the number of remaining tokens. Mutates ``symbols``.

    Merges the lowest-ranked adjacent pair, leftmost first, until no pair has a rank. The heap uses
    lazy deletion: entries invalidated by another merge are skipped when popped.
    """
    n_symbols = len(symbols)
    heap = [
        (rank, left, pair)
        for left, pair in enumerate(zip(symbols, symbols[1:]))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    # The empty sentinel never merges. It marks the end of the list and, at index -1, the start.
    symbols.append("")
    next_idx = list(range(1, n_symbols + 1))
    prev_idx = list(range(-1, n_symbols))
    n_merges = 0
    while heap:
        _, left, pair = heappop(heap)
        right = next_idx[left]
        if (symbols[left], symbols[right]) != pair:
            continue
        n_merges += 1
        merged = symbols[left] = pair[0] + pair[1]
        symbols[right] = ""
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        if (rank := get_rank(pair := (symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left], pair))
        if (rank := get_rank(pair := (merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left, pair))
    return n_symbols - n_merges


class _ByteLevelCounter:
    """Token counter for byte-level BPE. Ranks pairs by their position in the merge list."""

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        model = config["model"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(map(model.get, _UNSUPPORTED_MODEL_SETTINGS))
            or any(
                any(map(t.get, _UNSUPPORTED_TOKEN_SETTINGS))
                for t in config["added_tokens"]
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizer files can be counted")
        self.tokenizer = JsonTokenizer(content)
        self.counts = WordCache(
            lambda words: pa.array(map(self._count, words), pa.int32())
        )
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(model["merges"])
        }
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(self.tokenizer.added, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        backend = self.tokenizer.library
        self._normalize = (
            backend.normalizer.normalize_str if config["normalizer"] else str
        )
        self._pre_tokenize = backend.pre_tokenizer.pre_tokenize_str

    def _count(self, word: str) -> int:
        segments = self._special.split(word)
        n_tokens = len(segments) - 1
        for segment in segments:
            for pre_token, _ in self._pre_tokenize(self._normalize(segment)):
                symbols = list(pre_token)
                symbols[-1] += self._word_end
                n_tokens += count_bpe_tokens(symbols, self._ranks.get)
        return n_tokens


class _SentencePieceCounter:
    """Token counter for character-level SentencePiece BPE. Ranks pairs by merged piece score."""

    def __init__(self, content: bytes) -> None:
        self.tokenizer = SentencePieceTokenizer(content)
        if not (self.tokenizer.has_merge_ranks and self.tokenizer.has_byte_fallback):
            raise ValueError(
                "Only SentencePiece BPE models with byte fallback can be counted"
            )
        self.counts = WordCache(
            lambda words: pa.array(map(self._count, words), pa.int32())
        )
        vocab = self.tokenizer.pieces
        self._ranks = {
            (piece[:split_idx], piece[split_idx:]): -self.tokenizer.scores[piece_id]
            for piece, piece_id in vocab.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in vocab and piece[split_idx:] in vocab
        }

    def _count(self, word: str) -> int:
        vocab = self.tokenizer.pieces
        symbols = [
            symbol
            for char in word
            for symbol in ([char] if char in vocab else [""] * len(char.encode()))
        ]
        return count_bpe_tokens(symbols, self._ranks.get)
