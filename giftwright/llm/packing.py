"""Pack tokenized documents into training sequences without splitting documents that fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from giftwright.llm.arrays import to_list_array, counts_to_offsets, concat_ranges
from giftwright.llm.configurations import Layout, plan_layouts
from giftwright.llm.tasks import map_batches, broadcast_factory
from giftwright.llm.vocabulary import JsonTokenizer, WordCache, read_tokenizer
from giftwright.operators.ordering import with_running_totals
from giftwright.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_WORDS_PER_CALL = 1000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored. Null text is treated as empty and
            yields one piece with only the end token. Duplicate rows and null ids are processed
            like any other document.
        tokenizer_path: Path to a ``tokenizers`` file. The tokenizer adds no special tokens.
        capacity: Length of every piece of a document except the last.
        end_id: End-of-document token id.
        with_ids: If False, omit ``ids`` so packing can be planned without shuffling the tokens.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the
        document), ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers)
        and ``ids``.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_factory(
        spark, _CachingEncoder, read_tokenizer(spark, tokenizer_path)
    )

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = get_encoder().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        piece_offsets = counts_to_offsets(piece_lengths)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])
            ],
            "ids": to_list_array(ids, piece_offsets),
        }

    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    return map_batches(docs.select("doc_id", "text"), tokenize_batch, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces from :func:`tokenize_into_pieces` to sequences of ``capacity`` tokens.

    Only the length histogram (at most ``capacity`` rows) is collected to the driver, and the
    broadcast plan has a few layouts per distinct length. Pieces of equal length are assigned in id
    order; any number of pieces may share a length. Empty input returns no rows.

    Returns:
        The pieces with ``sequence_id`` (consecutive from 0) and ``offset`` (token offset in the
        sequence), replacing any existing columns with those names.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    runs = sorted(_iter_placement_runs(plan_layouts(histogram, capacity)))
    broadcast_plan = materialized.sparkSession.sparkContext.broadcast(
        np.array(runs, np.int64).reshape(-1, 5).T
    )

    def assign_positions(batch: pa.RecordBatch) -> dict:
        lengths, first_sequences, first_offsets, copies, sequence_counts = (
            broadcast_plan.value
        )
        first_ranks = counts_to_offsets(copies * sequence_counts)
        ranks = batch["rank"].to_numpy() - 1
        run_indices = np.searchsorted(first_ranks, ranks, "right") - 1
        sequence_indices, copy_indices = np.divmod(
            ranks - first_ranks[run_indices], copies[run_indices]
        )
        return {
            "given": batch["given"],
            "sequence_id": first_sequences[run_indices] + sequence_indices,
            "offset": first_offsets[run_indices] + copy_indices * lengths[run_indices],
        }

    sort_columns = ["length", "doc_id", "piece", "ids_crc32"]
    wrapped = materialized.select(*sort_columns, struct("*").alias("given"))
    ranked = with_running_totals(wrapped, [], sort_columns, {"rank": lit(1)}).select(
        "given", "rank"
    )
    schema = (
        f"given struct<{materialized.schema.toDDL()}>, sequence_id long, offset long"
    )
    return map_batches(ranked, assign_positions, schema).select(
        "given.*", "sequence_id", "offset"
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Combine pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _iter_placement_runs(
    layouts: Sequence[Layout],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield one run per layout and piece length.

    Each run is (length, first sequence id, first offset, copies per sequence, sequence count).
    """
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.pieces:
            yield length, sequence_id, offset, copies, layout.count
            offset += length * copies
        sequence_id += layout.count


class _CachingEncoder:
    """Encoder that caches token ids by word on each worker and only tokenizes cache misses."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = JsonTokenizer(content)
        self._word_ids = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = self._tokenizer.words(texts)
        ids = self._word_ids(words.distinct).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids, counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[start : start + _WORDS_PER_CALL]
            tokens = self._tokenizer.library.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += tokens.ids
            counts += np.bincount(
                np.array(tokens.word_ids, int), minlength=len(word_batch)
            ).tolist()
        return to_list_array(np.array(ids, np.int32), counts_to_offsets(counts))
