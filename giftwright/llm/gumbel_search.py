"""Sample lattice paths without replacement using Gumbel-perturbed A* search.

Adding independent Gumbel noise to each path's log probability and taking the top ``k`` gives a
sample without replacement (Kool et al., 2019). The search draws the noise top-down (Maddison et
al., 2014). A *hypothesis* is a path prefix, scored by the highest perturbed score of any
completion. This heuristic is exact, so the best hypothesis extends directly to a complete path.
Alternative branches along that path are added to the agenda, with scores truncated at the path's.

Each text is searched independently, but the searches are vectorized across a batch. Every random
number is a hash of the text's seed and the position at which it is drawn.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from giftwright.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, concat_ranges
from giftwright.llm.lattice import PROBABILITY_BITS, COST_UNIT, Lattice
from giftwright.llm.vocabulary import WordBatch

# Number of random bits per Gumbel sample, and the resulting upper bound on the noise.
_NOISE_BITS = 32
_MAX_NOISE = 23.0
# Branches within this cost of a path's start determine the pruning threshold for later ones.
_EARLY_COST = 3.0
# A hypothesis follows the path of iteration ``turn`` to byte offset ``place``, then takes ``edge``.
_HYPOTHESIS_DTYPE = np.dtype(
    [("row", "i8"), ("value", "f8"), ("turn", "i8"), ("place", "i8"), ("edge", "i8")]
)


class Paths(NamedTuple):
    """One path per text. A text with no paths left gets an empty path with a score of ``-inf``."""

    ids: np.ndarray
    offsets: np.ndarray
    log_probability: np.ndarray
    perturbed: np.ndarray


class _Steps(NamedTuple):
    """One path per text as a ragged array of steps. ``spent`` is the total cost before a step."""

    places: np.ndarray
    edges: np.ndarray
    spent: np.ndarray
    offsets: np.ndarray


class GumbelSearch:
    """Batched search for the top ``num_paths`` perturbed paths of each text, seeded per text."""

    def __init__(
        self, lattice: Lattice, words: WordBatch, seeds: np.ndarray, num_paths: int
    ) -> None:
        self._lattice = lattice
        self._seeds = seeds
        self._count = num_paths
        self._word_nodes = lattice.word_nodes[words.indices]
        self._row_words = words.offsets
        self._word_places = counts_to_offsets(lattice.remaining[self._word_nodes])
        self._row_places = self._word_places[words.offsets]
        self._taken: list[np.ndarray] = []
        rows = np.arange(len(seeds))
        starts = self._row_places[:-1]
        self._agenda = _build_hypotheses(
            rows, _sample_gumbel_noise(seeds), -1, starts - 1, -1
        )

    def best_values(self) -> np.ndarray:
        """Return the perturbed score of each text's best remaining path."""
        scores = np.full(len(self._seeds), -np.inf)
        np.maximum.at(scores, self._agenda["row"], self._agenda["value"])
        return scores

    def next_paths(self) -> Paths:
        """Pop and complete each text's best hypothesis, and push its branches onto the agenda."""
        scores = self.best_values()
        best_indices = np.flatnonzero(
            self._agenda["value"] == scores[self._agenda["row"]]
        )
        best_indices = best_indices[
            np.unique(self._agenda["row"][best_indices], return_index=True)[1]
        ]
        best = self._agenda[best_indices]

        path_edges = self._complete(best)
        positions = np.flatnonzero(path_edges >= 0)
        edges = path_edges[positions].astype(np.intp)
        offsets = np.searchsorted(positions, self._row_places)
        cumulative_cost = counts_to_offsets(self._lattice.cost[edges])
        branches = self._branches(
            best, _Steps(positions, edges, cumulative_cost, offsets)
        )
        self._agenda = np.concatenate([np.delete(self._agenda, best_indices), branches])
        self._taken.append(path_edges)
        log_probability = -np.diff(cumulative_cost[offsets]) * COST_UNIT
        return Paths(self._lattice.piece[edges], offsets, log_probability, scores)

    def _complete(self, best: np.ndarray) -> np.ndarray:
        """Complete the hypotheses and return the edge taken at each byte offset, or -1 if none."""
        lattice = self._lattice
        path_edges = np.full(self._row_places[-1], -1, np.int32)
        branches = best[best["edge"] >= 0]
        for row, _, iteration, position, edge in branches.tolist():
            start = self._row_places[row]
            path_edges[start:position], path_edges[position] = (
                self._taken[iteration][start:position],
                edge,
            )

        next_words = np.searchsorted(self._word_places, best["place"], "right")
        branch_word_ends = self._word_places[next_words[best["edge"] >= 0]]
        self._walk(
            path_edges,
            branches["row"],
            lattice.target[branches["edge"]],
            branch_word_ends,
        )
        counts = self._row_words[best["row"] + 1] - next_words
        rows = np.repeat(best["row"], counts)
        words = concat_ranges(next_words, counts)
        self._walk(
            path_edges, rows, self._word_nodes[words], self._word_places[words + 1]
        )
        return path_edges

    def _walk(
        self,
        path_edges: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        word_ends: np.ndarray,
    ) -> None:
        """Extend the best path to each word's end in place, sampling edges by their probability."""
        lattice = self._lattice
        stream_keys = self._origins(purpose=0)[rows]
        while len(active := np.flatnonzero(nodes != 0)):
            stream_keys = stream_keys[active]
            word_ends = word_ends[active]
            nodes = nodes[active]
            positions = word_ends - lattice.remaining[nodes]
            edges = lattice.first_edge[nodes]
            draws = _random_bits(
                stream_keys + positions.view(np.uint64) * GOLDEN_GAMMA, PROBABILITY_BITS
            )
            over_limit = np.flatnonzero(draws >= lattice.limit[edges])
            while len(over_limit):
                edges[over_limit] = next_edges = edges[over_limit] + 1
                over_limit = over_limit.compress(
                    draws[over_limit] >= lattice.limit[next_edges]
                )
            path_edges[positions], nodes = edges, lattice.target[edges]

    def _branches(self, best: np.ndarray, steps: _Steps) -> np.ndarray:
        """Return hypotheses branching off each path's new suffix, pruning any that cannot be popped.

        A branch scoring below ``num_paths`` others can be neither a sample nor the threshold. Later
        branches are less probable, so past some step even the maximum noise cannot qualify them.
        """
        rows = best["row"]
        first_steps = np.searchsorted(steps.places, best["place"], "right")

        def expand_within_cost(
            base_steps: np.ndarray, max_cost: np.ndarray | float
        ) -> np.ndarray:
            cost_limit = np.minimum(
                steps.spent[base_steps] + max_cost / COST_UNIT, steps.spent[-1]
            )
            end_steps = np.searchsorted(
                steps.spent, cost_limit.astype(np.int64), "right"
            )
            counts = (
                np.minimum(end_steps, steps.offsets[rows + 1]) - first_steps
            ).clip(0)
            return self._leaving(
                steps, np.repeat(rows, counts), concat_ranges(first_steps, counts)
            )

        early = expand_within_cost(first_steps, _EARLY_COST)
        early = early[np.lexsort((-early["value"], early["row"]))]
        cutoff_branches = early[
            np.arange(len(early)) - early["row"].searchsorted(early["row"])
            == self._count
        ]
        min_scores, parent_scores = np.full((2, len(self._seeds)), -np.inf)
        min_scores[cutoff_branches["row"]], parent_scores[rows] = (
            cutoff_branches["value"],
            best["value"],
        )

        branches = expand_within_cost(
            steps.offsets[rows], _MAX_NOISE - min_scores[rows]
        )
        branches = branches[branches["value"] >= min_scores[branches["row"]]]
        branches["value"] = -np.logaddexp(
            -parent_scores[branches["row"]], -branches["value"]
        )
        return branches

    def _leaving(
        self, steps: _Steps, rows: np.ndarray, step_indices: np.ndarray
    ) -> np.ndarray:
        """Build a hypothesis with an untruncated score for each edge not taken at these steps."""
        lattice = self._lattice
        nodes = lattice.source[steps.edges[step_indices]]
        num_alternatives = lattice.degree[nodes] - 1
        rows = np.repeat(rows, num_alternatives)
        step_indices = np.repeat(step_indices, num_alternatives)
        edges = concat_ranges(lattice.first_edge[nodes], num_alternatives)
        edges += edges >= steps.edges[step_indices]
        positions = steps.places[step_indices]
        cost = (
            steps.spent[step_indices]
            - steps.spent[steps.offsets][rows]
            + lattice.cost[edges]
        )
        branch_keys = mix64(
            self._origins(purpose=1)[rows] + positions.view(np.uint64) * GOLDEN_GAMMA
        )
        scores = (
            _sample_gumbel_noise(branch_keys + lattice.piece[edges].astype(np.uint64))
            - cost * COST_UNIT
        )
        return _build_hypotheses(rows, scores, len(self._taken), positions, edges)

    def _origins(self, purpose: int) -> np.ndarray:
        """Return each text's random stream key for this iteration, offset for batch positions."""
        stream_keys = mix64(
            mix64(self._seeds) + np.uint64(2 * len(self._taken) + purpose + 1)
        )
        return stream_keys - self._row_places[:-1].view(np.uint64) * GOLDEN_GAMMA


def _build_hypotheses(*fields: np.ndarray | int) -> np.ndarray:
    hypotheses = np.empty(len(fields[0]), _HYPOTHESIS_DTYPE)
    for name, values in zip(_HYPOTHESIS_DTYPE.names, fields):
        hypotheses[name] = values
    return hypotheses


def _random_bits(keys: np.ndarray, num_bits: int) -> np.ndarray:
    return mix64(keys) >> np.uint64(64 - num_bits)


def _sample_gumbel_noise(keys: np.ndarray) -> np.ndarray:
    return -np.log(-np.log((_random_bits(keys, _NOISE_BITS) + 0.5) / 2**_NOISE_BITS))
