"""Exact top-k inner product search with term-at-a-time scoring.

A *sparse row* has a ``vec_id``, its ``terms`` and their integer ``weights``. Queries and candidates
are hash-partitioned into blocks of bounded size, and each pair of blocks is cogrouped, so neither
side is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
)

from giftwright.llm.tasks import prepare_workers

# Target average number of weights per block of rows.
WEIGHTS_PER_BLOCK = 2_000_000

# Postings are expanded to a dense array for terms in at least this fraction of a block's rows.
_COMMON_TERM_FRACTION = 0.25
_INT64_INFO = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Convert ``vec_id`` and ``embedding`` to sparse rows with integer weights.

    Each component x is quantized to ``floor(scale * x)``. Vectors that are null or contain a null
    or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    weights = transform("embedding", lambda x: floor(x.cast("double") * scale))
    terms = transform("embedding", lambda _, position: position)
    return embeddings.filter(is_finite).select(
        "vec_id", terms.alias("terms"), weights.alias("weights")
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    weights_per_block: int = WEIGHTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Every candidate is scored, even if it shares no terms with the query, but the query's own id is
    excluded. Ties are broken by smaller id. Missing and null weights are treated as 0, and scores
    are clamped to the 64-bit range. Rows with a null id are dropped, and duplicate ids keep only
    the greatest row. Other columns are ignored. If either input is empty, no rows are returned.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    spark = queries.sparkSession
    prepare_workers(spark)
    num_query_blocks = _count_required_blocks(queries, weights_per_block)
    num_candidate_blocks = max(
        _count_required_blocks(candidates, weights_per_block),
        math.ceil(spark.sparkContext.defaultParallelism / num_query_blocks),
    )
    query_blocks = _assign_and_replicate_blocks(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_blocks = _assign_and_replicate_blocks(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = [
            np.empty((3, 0), np.int64),
            *_top_k_in_block(query_block, candidate_block, k),
        ]
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    group_keys = ["query_block", "candidate_block"]
    block_top_k = (
        query_blocks.groupBy(group_keys)
        .cogroup(candidate_blocks.groupBy(group_keys))
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return block_top_k.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _count_required_blocks(rows: DataFrame, weights_per_block: int) -> int:
    num_weights = rows.agg(F.sum(greatest(size("terms"), lit(1)))).first()[0]
    return math.ceil((num_weights or 1) / weights_per_block)


def _assign_and_replicate_blocks(
    rows: DataFrame,
    block_column: str,
    num_blocks: int,
    other_block_column: str,
    num_other_blocks: int,
) -> DataFrame:
    """Deduplicate by id, hash rows into blocks and replicate them per block of the other side."""
    entries = F.filter(
        arrays_zip("terms", "weights"), lambda e: e.terms.isNotNull() & (e.weights != 0)
    ).cast("array<struct<term: long, weight: long>>")
    return (
        rows.filter(isnotnull("vec_id"))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(coalesce(F.max(entries), array()).alias("entries"))
        .withColumn(block_column, pmod(F.hash("vec_id"), lit(num_blocks)))
        .withColumn(
            other_block_column, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
    )


def _top_k_in_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield a three-row array per query: its id, the block's top candidate ids and their scores."""
    if not (queries.num_rows and candidates.num_rows):
        return
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    index = _InvertedIndex(candidates["entries"].combine_chunks())
    for query_id, entries in zip(queries["vec_id"].to_pylist(), queries["entries"]):
        scores = index.scores(*(field.to_numpy() for field in entries.values.flatten()))
        top_indices = _top_k_indices(scores, k + (query_id in ids))
        top_indices = top_indices[ids[top_indices] != query_id]
        yield np.stack(
            [np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices]]
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores without sorting, breaking ties by lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]


class _InvertedIndex:
    """Inverted index over a block of sparse rows, mapping each term to its rows and weights.

    Scores accumulate in the narrowest dtype that cannot overflow. Postings for common terms are
    expanded to dense arrays aligned with the scores, so they can be added without row lookups.
    """

    def __init__(self, rows: pa.ListArray) -> None:
        terms, weights = (field.to_numpy() for field in rows.flatten().flatten())
        term_order = np.argsort(terms, kind="stable")
        self._terms = terms[term_order]
        self._rows = pc.list_parent_indices(rows).to_numpy()[term_order]
        self._weights = weights[term_order]
        self._size = len(rows)
        self._padded: dict[tuple[int, type], np.ndarray] = {}
        # A row may contain duplicate terms, whose weights are summed.
        run_ends = np.flatnonzero(np.diff(self._terms) | np.diff(self._rows))
        max_repeats = int(np.diff(run_ends, prepend=-1, append=len(terms) - 1).max())
        self._heaviest = max_repeats * max(
            int(weights.max(initial=0)), -int(weights.min(initial=0))
        )

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the inner product of the query with every indexed row."""
        score_bound = sum(map(abs, weights.tolist())) * self._heaviest
        dtype = next(
            (
                dtype
                for dtype in (np.int32, np.int64)
                if score_bound <= np.iinfo(dtype).max
            ),
            object,
        )
        scores = np.zeros(self._size, dtype)
        starts, ends = (
            self._terms.searchsorted(terms, side) for side in ("left", "right")
        )
        for weight, start, end in zip(weights.tolist(), starts.tolist(), ends.tolist()):
            if end - start >= _COMMON_TERM_FRACTION * self._size:
                if (start, dtype) not in self._padded:
                    self._padded[start, dtype] = self._scatter(
                        np.zeros_like(scores), 1, start, end
                    )
                scores += weight * self._padded[start, dtype]
            elif start < end:
                self._scatter(scores, weight, start, end)
        return (
            scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            if dtype is object
            else scores
        )

    def _scatter(
        self, scores: np.ndarray, weight: int, start: int, end: int
    ) -> np.ndarray:
        weights = self._weights[start:end].astype(scores.dtype, copy=False)
        np.add.at(scores, self._rows[start:end], weight * weights)
        return scores
