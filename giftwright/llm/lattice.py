"""A lattice of all SentencePiece segmentations of words, with transition probabilities."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from giftwright.llm.arrays import to_utf8_bytes
from giftwright.llm.vocabulary import SentencePieceTokenizer

# Probabilities and costs are fixed-point integers, so sums do not depend on other rows in a batch.
PROBABILITY_BITS = 53
COST_UNIT = 2.0**-28

# SentencePiece's log-probability penalty for an unknown piece, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0
# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = (
    1 + np.searchsorted([0xC0, 0xE0, 0xF0], range(256), "right")
).astype(np.int8)


class PieceTable:
    """A byte-level trie of a model's pieces, with their log weights and byte strings.

    A unigram model provides log probabilities directly. A BPE model only ranks its pieces, so
    their log probabilities are derived from Zipf's law. Both are scaled by ``alpha``; smaller
    values flatten the distribution.
    """

    def __init__(self, content: bytes, alpha: float = 1.0) -> None:
        self.tokenizer = tokenizer = SentencePieceTokenizer(content)
        model = tokenizer.library
        normal_piece_ids = list(tokenizer.pieces.values())
        scores = np.array(tokenizer.scores)[normal_piece_ids]
        if tokenizer.has_merge_ranks:
            zipf = 1 / np.arange(1, len(normal_piece_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        self.weights = np.full(len(model), alpha * (scores.min() - _UNKNOWN_PENALTY))
        self.weights[normal_piece_ids] = alpha * scores

        piece_bytes = [b""] * len(model)
        piece_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, piece_id in enumerate(
            tokenizer.byte_pieces if tokenizer.has_byte_fallback else []
        ):
            piece_bytes[piece_id] = bytes([byte])
        transitions: dict[int, int] = {}
        terminal_states = []
        for text, piece_id in tokenizer.pieces.items():
            piece_bytes[piece_id], state = text.encode(), 0
            for byte in piece_bytes[piece_id]:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states.append(state)
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._transitions = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_states] = normal_piece_ids
        self._added_prefix = b" " * (model.normalize("a") != "a")

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each row of piece ids to bytes, stripping the leading space added by the model."""
        data, byte_offsets = to_utf8_bytes(self._spellings.take(ids))
        rows = np.split(data, byte_offsets[offsets[1:-1]])
        return [row.tobytes().removeprefix(self._added_prefix) for row in rows]

    def matches(self, heads: np.ndarray, tails: np.ndarray) -> list[tuple]:
        """Find the pieces that are prefixes of each byte string, shortest first.

        Strings are linked lists: ``heads`` holds the first byte and ``tails`` the index of the
        remaining suffix. Returns a tuple of string indices, suffix indices and piece ids for each
        piece length. Out-of-vocabulary characters use byte fallback if the model supports it,
        and the unknown piece otherwise.
        """
        char_lengths = _UTF8_CHAR_LENGTHS[heads]
        is_known = heads < 0
        string_ids = suffix_ids = np.flatnonzero(heads & 0xC0 != 0x80)
        states = np.zeros(len(string_ids), np.int64)
        prefix_matches = []
        while len(string_ids):
            states = self._transitions.get_indexer(states << 8 | heads[suffix_ids]) + 1
            active = np.flatnonzero(states)
            string_ids = string_ids[active]
            suffix_ids = tails[suffix_ids[active]]
            states = states[active]
            piece_ids = self._piece_at[states]
            terminal = np.flatnonzero(piece_ids >= 0)
            prefix_matches.append(
                (
                    matched := string_ids[terminal],
                    suffix_ids[terminal],
                    piece_ids[terminal],
                )
            )
            is_known[matched[char_lengths[matched] == len(prefix_matches)]] = True

        unknown = np.flatnonzero(~is_known)
        suffix_ids = tails[unknown]
        if self.tokenizer.has_byte_fallback:
            return [
                (
                    unknown,
                    suffix_ids,
                    np.take(self.tokenizer.byte_pieces, heads[unknown]),
                ),
                *prefix_matches,
            ]
        for bytes_skipped in (1, 2, 3):
            suffix_ids = np.where(
                char_lengths[unknown] > bytes_skipped, tails[suffix_ids], suffix_ids
            )
        return [(unknown, suffix_ids, self.tokenizer.library.unk_id()), *prefix_matches]


class Lattice:
    """A segmentation lattice shared by many words. Edges are pieces; nodes are remaining suffixes.

    Words with a common suffix share its nodes, and node 0 is the terminal node for every word.
    Words are segmented independently, so a word's nodes are reused for all of its occurrences.

    Attributes:
        word_nodes: Start node of each word.
        remaining: Number of bytes remaining at each node.
        first_edge, degree: Each node's first edge index and out-degree. Edges are ordered longest
            piece first.
        source, target, piece: Each edge's source node, target node and piece id.
        cost: Negative log probability of each edge, given its source node.
        limit: Cumulative probability of the source node's edges, up to and including each edge.
    """

    def __init__(self, table: PieceTable, words: pa.Array) -> None:
        self._lay_out_edges(table.matches(*self._number_nodes(*to_utf8_bytes(words))))
        log_probs = self._step_log_chances(table.weights[self.piece])
        self.cost = (0.5 - log_probs / COST_UNIT).astype(np.int64)
        probs = (np.exp(log_probs) * 2**PROBABILITY_BITS).astype(np.uint64)
        cumulative_probs = np.cumsum(probs)
        self.limit = (
            cumulative_probs - (cumulative_probs - probs)[self.first_edge[self.source]]
        )
        self.limit[(self.first_edge + self.degree)[1:] - 1] = 2**PROBABILITY_BITS

    def _number_nodes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign ids to distinct suffixes, shortest first; return their head bytes and tail ids."""
        self.word_nodes = np.zeros(len(offsets) - 1, np.int64)
        active_words = np.arange(len(offsets) - 1)
        suffixes = [np.zeros(1, np.int64)]
        num_nodes = 1
        while len(active_words):
            positions = offsets[active_words + 1] - len(suffixes)
            codes, uniques = pd.factorize(
                self.word_nodes[active_words] << 8 | data[positions]
            )
            self.word_nodes[active_words] = num_nodes + codes
            suffixes.append(uniques)
            active_words = active_words[positions > offsets[active_words]]
            num_nodes = num_nodes + len(uniques)
        self.remaining = np.repeat(
            np.arange(len(suffixes)), [len(level) for level in suffixes]
        )
        tails, heads = np.divmod(np.concatenate(suffixes), 256)
        heads[0] = -1
        return heads, tails

    def _lay_out_edges(self, matches: list[tuple]) -> None:
        sources = np.concatenate([nodes for nodes, _, _ in matches])
        self.degree = np.bincount(sources, minlength=len(self.remaining))
        self.first_edge = np.cumsum(self.degree)
        self.source, self.target = np.empty((2, len(sources)), np.intp)
        self.piece = np.empty(len(sources), np.int32)
        for nodes, targets, piece_ids in matches:
            self.first_edge[nodes] = edges = self.first_edge[nodes] - 1
            self.source[edges], self.target[edges], self.piece[edges] = (
                nodes,
                targets,
                piece_ids,
            )

    def _step_log_chances(self, weights: np.ndarray) -> np.ndarray:
        """Compute edge log probabilities with the backward algorithm, batched by suffix length."""
        log_beta = np.zeros(len(self.remaining))
        for start, end in pairwise(np.cumsum(np.bincount(self.remaining))):
            first_edges = self.first_edge[start:end]
            edges = slice(first_edges[0], first_edges[-1] + self.degree[end - 1])
            edge_scores = weights[edges] + log_beta[self.target[edges]]
            log_beta[start:end] = np.logaddexp.reduceat(
                edge_scores, first_edges - first_edges[0]
            )
        return weights + log_beta[self.target] - log_beta[self.source]
