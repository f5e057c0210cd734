"""Tests that sequence packing preserves all tokens, respects capacity and needs little padding."""

import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from giftwright.llm.configurations import (
    Layout,
    best_fit,
    exact_fit,
    plan_layouts,
    solve_configuration_program,
)
from giftwright.llm.packing import (
    pack_pieces,
    tokenize_into_pieces,
    build_training_sequences,
)
from tests.comparing import assert_rows, collect_by_key, records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_prose

TOKENIZER_PATH = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def count_sequences(layouts, histogram, capacity):
    packed_counts = Counter()
    for layout in layouts:
        assert 0 < layout.tokens <= capacity and layout.count > 0
        for length, copies in layout.pieces:
            packed_counts[length] += copies * layout.count
    assert packed_counts == Counter(histogram)
    return sum(layout.count for layout in layouts)


@settings(max_examples=25, deadline=None)
@given(st.data(), st.sampled_from([1, 7, 100, 333]))
def test_every_piece_is_packed_exactly_once(data, capacity):
    counts = st.sampled_from([1, 2, 5, 1000, 10**10])
    histogram = data.draw(st.dictionaries(st.integers(1, capacity), counts))
    count_sequences(plan_layouts(histogram, capacity), histogram, capacity)
    for heuristic in (exact_fit, best_fit):
        count_sequences(heuristic([], histogram, capacity), histogram, capacity)


def test_configuration_lp_covers_demand_and_is_near_optimal():
    solution = solve_configuration_program([23, 26, 27, 51], [1200, 600, 600, 600], 100)
    covered = sum(
        np.multiply(configuration, count) for configuration, count in solution.items()
    )
    assert (covered >= np.array([1200, 600, 600, 600]) - 1e-6).all()
    assert 900 - 1e-6 <= sum(solution.values()) <= 950


def test_configuration_lp_improves_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(best_fit([], histogram, 100), histogram, 100) == 1100
    assert count_sequences(plan_layouts(histogram, 100), histogram, 100) <= 930


def test_exact_fit_uses_two_pieces_to_fill_gap_left_by_best_fit():
    partial_layouts = [Layout(((40, 1),), 2)]
    remaining = {35: 1, 34: 1, 26: 1, 25: 1, 50: 1, 30: 1, 20: 1}
    histogram = {40: 2, **remaining}
    assert (
        count_sequences(best_fit(partial_layouts, remaining, 100), histogram, 100) == 4
    )
    assert (
        count_sequences(exact_fit(partial_layouts, remaining, 100), histogram, 100) == 3
    )


@pytest.mark.parametrize("scale", [1, 10**6])
def test_packing_overhead_is_within_10_ppm_for_lognormal_lengths(scale):
    rng = random.Random(0)
    lengths = Counter(int(rng.lognormvariate(6.5, 1)) % 4096 + 1 for _ in range(50_000))
    histogram = {length: count * scale for length, count in lengths.items()}
    layouts = plan_layouts(histogram, 4096)
    lower_bound = sum(length * count for length, count in histogram.items()) / 4096
    assert count_sequences(layouts, histogram, 4096) <= math.ceil(1.00001 * lower_bound)
    assert len(layouts) <= 3 * len(histogram)


def test_sequences_match_reference_token_ids_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(20_000, 0),
        *(make_prose(n % 40, n) for n in range(200)),
        *["hot"] * 99,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = []
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = ids[start : start + 64]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (key, piece, start, len(piece_tokens), checksum, piece_tokens)
            )

    docs = documents(spark, rows, "length", "piece", "offset", "rank")
    packed = pack_pieces(
        tokenize_into_pieces(docs, TOKENIZER_PATH, 64, end_id=1), 64
    ).cache()
    assert_rows(packed.drop("sequence_id", "offset"), *expected)
    tokens_by_sequence = defaultdict(list)
    for row in sorted(records(packed), key=lambda row: row["offset"]):
        assert row["offset"] == len(tokens_by_sequence[row["sequence_id"]])
        tokens_by_sequence[row["sequence_id"]] += row["ids"]
    assert sorted(tokens_by_sequence) == list(range(len(tokens_by_sequence)))
    assert max(map(len, tokens_by_sequence.values())) == 64
    assert (
        len(tokens_by_sequence) <= math.ceil(sum(row[3] for row in expected) / 64) + 1
    )
    sequences = collect_by_key(build_training_sequences(packed), "sequence_id")
    assert {key: row["ids"] for key, row in sequences.items()} == tokens_by_sequence


def test_empty_input_returns_no_pieces(spark):
    assert_rows(
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), TOKENIZER_PATH, 64, end_id=1), 64
        )
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.createDataFrame([(9,)], "length long"), 8)
