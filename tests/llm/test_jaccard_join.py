"""Tests that the Chosen Path similarity join matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from giftwright.llm.brute_force import count_pairwise_intersections
from giftwright.llm.chosen_paths import JoinPlan, compute_minhash, build_leaf_buckets
from giftwright.llm.jaccard_join import JaccardJoin
from tests.comparing import assert_rows, records
from tests.llm.corpora import documents, make_prose, words


def shingles(text):
    tokens = text.lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def make_synthetic_texts():
    """Generate a dense cluster, an edit chain, partial overlaps, duplicates and unrelated texts."""
    rng = random.Random(0)

    def replace_words(original, edits):
        positions = rng.sample(range(len(original)), edits)
        return [
            f"new{rng.random()}" if i in positions else word
            for i, word in enumerate(original)
        ]

    chain = [words(120, "chain")]
    for _ in range(15):
        chain.append(replace_words(chain[-1], 2))
    texts = [
        *(replace_words(words(150, "dense"), rng.randint(1, 3)) for _ in range(70)),
        *chain,
        *(words(60, "passage") + words(60, n) for n in range(200)),
        *[chain[3]] * 40,
        *(words(50, f"loner {n}") for n in range(30)),
    ]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("plan", [JoinPlan(), JoinPlan(leaf_sets=12, tile_sets=10)])
def test_pairs_and_connected_components_match_brute_force(spark, plan):
    texts = make_synthetic_texts()
    sets = list(map(shingles, texts))
    similarity = {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(range(len(sets)), 2)
    }
    edges = {pair: value for pair, value in similarity.items() if value >= 0.8}
    components = list(range(len(sets)))
    for pair in edges:
        low, high = sorted(components[key] for key in pair)
        components = [low if label == high else label for label in components]
    set_ids = [sets.index(shingle_set) for shingle_set in sets]

    join = JaccardJoin(documents(spark, enumerate(texts)), plan)
    degrees = np.bincount(np.ravel(list(edges)), minlength=len(sets)).tolist()
    assert_rows(join.classes(), *zip(range(len(sets)), components, degrees))
    assert_rows(join.membership(), *enumerate(set_ids))
    set_pairs = (pair for pair in edges if all(set_ids[key] == key for key in pair))
    assert_rows(join.pairs(), *((*pair, edges[pair]) for pair in set_pairs))


def test_handles_edge_case_rows(spark):
    long_text = make_prose(30_000, 0)
    threshold_words = words(14, 1)
    cases = [
        (1, None, 1, 0),
        (2, "", 2, 0),
        (3, " \n", 3, 0),
        (4, "Two words", 4, 1),
        (5, " two\nWORDS ", 4, 1),
        (6, "two", 6, 0),
        (7, long_text, 7, 1),
        (8, long_text + " and more", 7, 1),
        (9, " ".join(threshold_words), 9, 1),
        (10, " ".join(threshold_words[:12]), 9, 1),
    ]
    rows = [
        *(case[:2] for case in cases),
        (None, long_text),
        (8, long_text + " and more"),
        (6, "other"),
    ]
    docs = documents(spark, rows, "set_id", "digest", "path", "version")
    assert_rows(
        JaccardJoin(docs).classes(), *((key, *result) for key, _, *result in cases)
    )
    assert_rows(JaccardJoin(documents(spark, [])).classes())


def test_shared_passage_does_not_create_skewed_bucket(spark):
    rng = np.random.default_rng(0)
    passage, *suffixes = rng.integers(2**63, size=(1001, 50), dtype=np.uint64)
    rows = [
        (key, 100, compute_minhash(np.append(passage, suffix)).tobytes())
        for key, suffix in enumerate(suffixes)
    ]
    sets = spark.createDataFrame(rows, "set_id long, size long, tokens binary")
    leaves = records(build_leaf_buckets(sets, JoinPlan(recall=0.9, leaf_sets=50)))
    assert sum(row["members"] for row in leaves) < 1000**2 / 4


def test_runs_needed_increases_with_depth_and_recall():
    baseline_runs = JoinPlan().runs_needed(4)
    assert (
        JoinPlan(recall=0.9).runs_needed(4) < baseline_runs < JoinPlan().runs_needed(8)
    )
    assert JoinPlan(threshold=1).runs_needed(8) == 1


def test_intersection_counts_are_exact_across_column_blocks():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(30_000, size=rng.integers(600))) for _ in range(300)]
    counts = count_pairwise_intersections(sets)
    assert all(
        counts[n, n + 1] == len(np.intersect1d(sets[n], sets[n + 1]))
        for n in range(299)
    )
