"""Tests that sampled segmentations are distinct, round-trip, and follow the expected distribution."""

import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from giftwright.llm.lattice import PieceTable
from giftwright.llm.segmentations import decode_segmentations, sample_segmentations
from tests.comparing import assert_rows, assert_same_rows, records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_prose

MODEL_PATH = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
ALPHA = 0.2


@pytest.fixture(scope="module")
def table():
    return PieceTable(Path(MODEL_PATH).read_bytes(), ALPHA)


def enumerate_segmentations(piece_table, text):
    """Return a mapping from every segmentation of the text to its probability."""

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if suffix[:end] in piece_table.tokenizer.pieces:
                yield from (
                    (piece_table.tokenizer.pieces[suffix[:end]], *tail)
                    for tail in iter_segmentations(suffix[end:])
                )

    weights = {
        ids: math.exp(piece_table.weights[list(ids)].sum())
        for ids in iter_segmentations(f" {text}")
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_distribution_matches_sampling_without_replacement(spark, table):
    probabilities = enumerate_segmentations(table, "into it")
    num_draws = 20_000
    docs_df = spark.range(num_draws).selectExpr("id AS doc_id", "'into it' AS text")
    rows = records(sample_segmentations(docs_df, MODEL_PATH, 3, ALPHA))
    assert len({(row["doc_id"], *row["ids"]) for row in rows}) == 3 * num_draws

    noise = np.random.default_rng(0).gumbel(size=(100_000, len(probabilities)))
    reference_samples = np.argsort(
        -(np.log(list(probabilities.values())) + noise), axis=1
    )
    for rank in (1, 2, 3):
        counts = Counter(tuple(row["ids"]) for row in rows if row["rank"] == rank)
        expected = np.bincount(
            reference_samples[:, rank - 1], minlength=len(probabilities)
        ) / len(reference_samples)
        assert [counts[ids] / num_draws for ids in probabilities] == pytest.approx(
            expected, abs=0.012
        )

    weights = [math.exp(row["log_probability"] - row["log_inclusion"]) for row in rows]
    estimate = np.dot(weights, [len(row["ids"]) for row in rows])
    mean_length = sum(
        len(ids) * probability for ids, probability in probabilities.items()
    )
    assert estimate / num_draws == pytest.approx(mean_length, rel=0.02)


def test_short_text_yields_all_segmentations(spark, table):
    probabilities = enumerate_segmentations(table, "the cat")
    rows = records(
        sample_segmentations(documents(spark, [(1, "the cat")]), MODEL_PATH, 100, ALPHA)
    )
    assert len(rows) == len(probabilities) < 100
    assert {
        tuple(r["ids"]): math.exp(r["log_probability"]) for r in rows
    } == pytest.approx(probabilities)
    assert all(row["log_inclusion"] == 0 for row in rows)


def test_edge_case_samples_round_trip_and_are_deterministic_per_doc_id(spark, table):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_prose(30_000, 0),
                make_prose(50, 1),
                make_prose(50, 1),
            ]
        )
    )
    texts[None] = "no id"
    docs_df = documents(spark, texts.items(), "ids", "rank", "seed")
    samples_df = sample_segmentations(docs_df, MODEL_PATH, 4, ALPHA).cache()
    samples_by_doc = defaultdict(list)
    for row in records(decode_segmentations(samples_df, MODEL_PATH).orderBy("rank")):
        text = texts[row["doc_id"]] or ""
        assert row["round_trips"]
        assert row["text"] == table.tokenizer.library.decode(row["ids"]) == text
        samples_by_doc[row["doc_id"]].append((row["perturbed"], tuple(row["ids"])))
    for doc_id, samples in samples_by_doc.items():
        assert samples == sorted(samples, reverse=True)
        assert (
            len({ids for _, ids in samples})
            == len(samples)
            == {0: 1, 1: 1, 2: 2, 3: 2}.get(doc_id, 4)
        )
    assert samples_by_doc.keys() == texts.keys()
    assert samples_by_doc[9][0][1] != samples_by_doc[10][0][1]

    resampled_df = sample_segmentations(
        docs_df.union(docs_df).repartition(2), MODEL_PATH, 4, ALPHA
    )
    assert_same_rows(resampled_df, samples_df.union(samples_df))


def test_unigram_model_uses_its_own_probabilities_and_unknown_piece(spark, tmp_path):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece, probability in {"▁": 0.5, "a": 0.2, "▁a": 0.3}.items():
        model.pieces.add(piece=piece, score=math.log(probability))
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    rows = records(
        sample_segmentations(documents(spark, [(1, "a😀")]), str(path), 5, alpha=1)
    )
    probabilities = {
        tuple(row["ids"]): math.exp(row["log_probability"]) for row in rows
    }
    assert probabilities == pytest.approx({(3, 0): 0.75, (1, 2, 0): 0.25})
    assert not any(row["round_trips"] for row in rows)


def test_decodes_edge_case_token_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([1, 2],), ([None, 10**6],), ([198],)], "ids array<int>"
    )
    decoded_df = decode_segmentations(ids_df.coalesce(1), MODEL_PATH).select("text")
    assert_rows(decoded_df, ("",), ("",), ("⁇  ⁇ ",), ("�",))


def test_handles_empty_input_and_null_text(spark):
    assert_rows(
        decode_segmentations(
            sample_segmentations(documents(spark, []), MODEL_PATH, 2), MODEL_PATH
        )
    )
    null_text_samples_df = sample_segmentations(
        documents(spark, [(1, None)]), MODEL_PATH, 2
    )
    assert_rows(null_text_samples_df.drop("perturbed"), (1, 1, [], 0.0, 0.0, True))
