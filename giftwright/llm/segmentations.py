"""Sample distinct SentencePiece segmentations of texts and decode them back to text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from giftwright.llm.arrays import to_list_array
from giftwright.llm.gumbel_search import GumbelSearch
from giftwright.llm.lattice import Lattice, PieceTable
from giftwright.llm.tasks import (
    BATCH_BYTES,
    map_batches,
    broadcast_factory,
    prepare_workers,
)
from giftwright.llm.vocabulary import read_tokenizer

_SAMPLE_SCHEMA = """
    doc_id long, rank int, ids array<int>, log_probability double, perturbed double,
    log_inclusion double, round_trips boolean
"""
# Beyond this absolute log rate, the inclusion probability rounds to 1 (high) or to the rate (low).
_SATURATION_THRESHOLD = 40.0


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    num_samples: int,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample distinct segmentations of each full text for subword regularization.

    Samples depend only on the text, its ``doc_id`` and the arguments, so duplicate rows and task
    retries produce identical results. Requires one scan and no shuffle.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored. A null id is treated like any
            other key. Null or empty text has a single, empty segmentation.
        model_path: Path to a unigram or BPE SentencePiece model.
        num_samples: Number of segmentations to sample without replacement. If a text has fewer,
            all are returned.
        alpha: Exponent applied to each segmentation's probability; 0 samples uniformly.
        seed: Random seed. Change it, for example every epoch, to get new samples.

    Returns:
        One row per sample: ``doc_id``, ``rank`` (1-based), ``ids``, ``log_probability`` (among the
        text's segmentations), ``perturbed`` (the ranking score) and ``log_inclusion`` (the log
        inclusion probability). Weighting samples by probability over inclusion probability gives
        an unbiased estimate of any mean over all segmentations. ``round_trips`` is true if the ids
        decode to the original text, which holds unless the model's normalization changed it.
    """
    if num_samples < 1:
        raise ValueError("At least one sample must be drawn")
    spark = docs.sparkSession
    get_piece_table = broadcast_factory(
        spark, PieceTable, read_tokenizer(spark, model_path), alpha
    )
    seeds = xxhash64(lit(seed), col("doc_id").cast("long")).alias("seed")
    seeded_docs = docs.select("doc_id", coalesce("text", lit("")).alias("text"), seeds)
    return map_batches(
        seeded_docs,
        lambda batch: _sample_batch(get_piece_table(), batch, num_samples),
        _SAMPLE_SCHEMA,
        batch_bytes=BATCH_BYTES // max(num_samples, 3),
    )


def decode_segmentations(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, replacing any existing column with that name.

    Null or empty arrays decode to an empty string. Null and out-of-vocabulary ids map to the
    unknown piece, control pieces produce no output, and invalid UTF-8 bytes become U+FFFD.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    get_piece_table = broadcast_factory(
        spark, PieceTable, read_tokenizer(spark, model_path)
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        model = get_piece_table().tokenizer.library
        ids = id_lists.values.fill_null(-1).to_numpy()
        valid_ids = np.where((ids >= 0) & (ids < len(model)), ids, model.unk_id())
        decoded_texts = get_piece_table().spell(valid_ids, id_lists.offsets.to_numpy())
        return pa.array([text.decode(errors="replace") for text in decoded_texts])

    return df.withColumn("text", arrow_udf(decode, "string")("ids"))


def _sample_batch(
    piece_table: PieceTable, batch: pa.RecordBatch, num_samples: int
) -> dict:
    words = piece_table.tokenizer.words(batch["text"])
    seeds = batch["seed"].to_numpy().view(np.uint64)
    search = GumbelSearch(
        Lattice(piece_table, words.distinct), words, seeds, num_samples
    )
    sampled_paths = [search.next_paths() for _ in range(num_samples)]
    threshold = search.best_values()
    texts = batch["text"].cast(pa.large_binary()).to_pylist()

    rank_batches = []
    for rank, paths in enumerate(sampled_paths, 1):
        decoded_texts = piece_table.spell(paths.ids, paths.offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "rank": np.full(len(batch), rank),
            "ids": to_list_array(paths.ids, paths.offsets),
            "log_probability": paths.log_probability,
            "perturbed": paths.perturbed,
            "log_inclusion": _log_exceedance_probability(
                paths.log_probability - threshold
            ),
            "round_trips": [
                text == decoded for text, decoded in zip(texts, decoded_texts)
            ],
        }
        rank_batches.append(
            pa.record_batch(columns).filter(np.isfinite(paths.perturbed))
        )
    combined = pa.concat_batches(rank_batches)
    return dict(zip(combined.column_names, combined.columns))


def _log_exceedance_probability(log_rate: np.ndarray) -> np.ndarray:
    """Return log P(score + Gumbel noise > threshold), given ``log_rate = score - threshold``."""
    exact = np.log(
        -np.expm1(-np.exp(log_rate.clip(-_SATURATION_THRESHOLD, _SATURATION_THRESHOLD)))
    )
    return np.where(log_rate < -_SATURATION_THRESHOLD, log_rate, exact)
