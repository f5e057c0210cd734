"""Candidate buckets for a Jaccard self-join (Christiani, Pagh and Sivertsen, "CPSJoin", 2018).

Each set is embedded as ``NUM_MINHASH_TOKENS`` MinHash tokens, so two sets share a sampled token
with probability equal to their Jaccard similarity. A *run* starts with all sets in one bucket.
Large buckets are split recursively on newly sampled tokens, along several independent branches; the
tokens chosen so far form the bucket's *path*. Similar sets tend to collide in a small bucket, a
*leaf*, while dissimilar sets separate early. Runs are repeated until the target recall is reached.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
)

from giftwright.llm.arrays import GOLDEN_GAMMA, mix64
from giftwright.operators.grouping import aggregate, union_all
from giftwright.operators.joins import lookup
from giftwright.sources.scratch import materialize

NUM_MINHASH_TOKENS = 128

# Target collision probability per branch for a pair at the threshold. Sets the tokens per split.
_STEP_PROBABILITY = 0.6
# Minimum expected number of branches per split in which such a pair collides.
_EXPECTED_SURVIVING_BRANCHES = 1.25
# A bucket above this fraction of its parent holds mostly similar sets, so splitting will not help.
_DENSE_FRACTION = 0.6
# Depth assumed for the initial number of runs. More runs are added if the recursion goes deeper.
_TYPICAL_DEPTH = 4
_MULTIPLIERS = (
    mix64(np.arange(1, NUM_MINHASH_TOKENS + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        "<u4"
    )
    | 1
)
_ELEMENTS_PER_CHUNK = 1024


@dataclass(frozen=True)
class JoinPlan:
    """Configuration and derived search parameters for a Jaccard similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity for a pair to match.
        shingle_words: Number of words per shingle.
        recall: Minimum probability of finding a pair exactly at the threshold. Recall rises
            steeply with similarity. Every reported pair is verified exactly.
        leaf_sets: Buckets of up to this many sets are compared by brute force.
        tile_sets: Approximate number of sets per tile when comparing larger leaves.
        tile_shingles: Approximate number of shingles per tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_sets: int = 256
    tile_sets: int = 1024
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-9):
            raise ValueError(
                "The threshold must be from 0.2 to 1, and the recall between 0 and 1"
            )

    @cached_property
    def tokens_per_split(self) -> int:
        """Number of sampled tokens that the sets in a child bucket must share."""
        return max(1, sum(self.threshold**n >= _STEP_PROBABILITY for n in range(1, 9)))

    @cached_property
    def branches(self) -> int:
        """Number of independent branches per split."""
        return math.ceil(
            _EXPECTED_SURVIVING_BRANCHES / self.threshold**self.tokens_per_split
        )

    @cached_property
    def min_shared_tokens(self) -> int:
        """Minimum shared tokens to verify a pair. Uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._shared_token_odds), (1 - self.recall) / 10)
        )

    def runs_needed(self, depth: int) -> int:
        """Return the runs needed for the target recall if every path takes ``depth`` splits."""
        collision_prob = (
            np.arange(NUM_MINHASH_TOKENS + 1) / NUM_MINHASH_TOKENS
        ) ** self.tokens_per_split
        survival_prob = 1.0 * (
            np.arange(NUM_MINHASH_TOKENS + 1) >= self.min_shared_tokens
        )
        for _ in range(depth):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** self.branches
        pmf = self._shared_token_odds
        return next(
            runs
            for runs in count(1)
            if 1 - pmf @ (1 - survival_prob) ** runs >= self.recall
        )

    @cached_property
    def _shared_token_odds(self) -> np.ndarray:
        """Binomial PMF of the number of tokens shared by a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_MINHASH_TOKENS, n) * p**n * q ** (NUM_MINHASH_TOKENS - n)
                for n in range(NUM_MINHASH_TOKENS + 1)
            ]
        )


def compute_minhash(hashes: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of well-mixed hashes, as little-endian 32-bit tokens."""
    elements = hashes.astype("<u4") | 1
    signature = np.full(NUM_MINHASH_TOKENS, 2**32 - 1, "<u4")
    for start in range(0, len(elements), _ELEMENTS_PER_CHUNK):
        permuted = np.multiply.outer(
            _MULTIPLIERS, elements[start : start + _ELEMENTS_PER_CHUNK]
        )
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def build_leaf_buckets(sets: DataFrame, plan: JoinPlan) -> DataFrame:
    """Build the leaf buckets of all runs from ``set_id``, ``size`` and binary ``tokens`` columns.

    Returns:
        ``path`` and ``set_id`` for each member of a non-singleton leaf, with the leaf's set count
        (``members``) and total shingle count (``shingles``).
    """
    leaves, completed_runs, depth = [], 0, _TYPICAL_DEPTH
    while completed_runs < (required_runs := plan.runs_needed(depth)):
        levels = _build_leaves_by_depth(
            sets, range(completed_runs, required_runs), plan
        )
        leaves += levels
        completed_runs = required_runs
        depth = max(depth, len(levels))
    return union_all(
        level.select("path", "set_id", "members", "shingles") for level in leaves
    )


def _build_leaves_by_depth(
    sets: DataFrame, runs: range, plan: JoinPlan
) -> list[DataFrame]:
    """Return the leaves at each depth, splitting the buckets of all given runs together."""
    roots = sets.withColumn("path", explode(sequence(lit(runs[0]), lit(runs[-1]))))
    # Drop the tokens column after the first split, since nearly all buckets are leaves by then.
    level = materialize(
        _with_bucket_sizes(_split_buckets(roots, plan).select("path", "set_id", "size"))
    )
    is_leaf = col("members") <= plan.leaf_sets
    leaves = [level.filter(is_leaf)]
    while not (oversized := level.filter(~is_leaf)).isEmpty():
        if "tokens" not in oversized.columns:
            oversized = oversized.join(sets.select("set_id", "tokens"), "set_id")
        parents = oversized.selectExpr(
            "path", "set_id", "size", "tokens", "members AS parent_members"
        )
        level = materialize(_with_bucket_sizes(_split_buckets(parents, plan)))
        is_dense = col("members") > _DENSE_FRACTION * col("parent_members")
        is_leaf = (col("members") <= plan.leaf_sets) | is_dense
        leaves.append(level.filter(is_leaf))
    return leaves


def _split_buckets(members: DataFrame, plan: JoinPlan) -> DataFrame:
    """Explode each member into one row per branch, hashing its sampled tokens into ``path``."""
    paths = []
    for branch in range(plan.branches):
        hashes = (
            F.hash("path", lit(branch), lit(n)) for n in range(plan.tokens_per_split)
        )
        sampled_tokens = (
            substr("tokens", 4 * pmod(h, lit(NUM_MINHASH_TOKENS)) + 1, lit(4))
            for h in hashes
        )
        paths.append(xxhash64("path", lit(branch), *sampled_tokens))
    return members.withColumn("path", explode(array(*paths)))


def _with_bucket_sizes(members: DataFrame) -> DataFrame:
    """Add bucket sizes and drop singletons. Sizes are aggregated without collecting members."""
    sizes = aggregate(members, ["path"], members=F.count("*"), shingles=F.sum("size"))
    return lookup(members, sizes.filter("members > 1"), "path", "inner")
