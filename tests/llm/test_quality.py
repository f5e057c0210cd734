"""Tests that the quality classifier detects unlabelled spam and estimates the class prior."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from giftwright.llm.quality import (
    estimate_best_bin_prior,
    fit_quality_model,
    filter_by_quality,
    minimize_risk,
    with_features,
)
from giftwright.llm.queries import quality_scores
from giftwright.llm.text_features import FEATURES, extract_text_features
from tests.comparing import assert_rows, assert_same_rows, collect_by_key, records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_prose, words


def make_spam(seed):
    """Generate one of three kinds of synthetic spam, selected by the seed."""
    sampled_words = words(80, seed)
    return [
        " | ".join(sampled_words),
        "!! ".join(sampled_words).upper(),
        " ".join(sampled_words[:2] * 40),
    ][seed % 3]


def test_detects_spam_without_negative_labels(spark):
    rows = [
        (
            doc_id,
            (
                make_spam(doc_id)
                if doc_id % 4 == 3
                else make_prose(40 + doc_id % 89, doc_id)
            ),
        )
        for doc_id in range(800)
    ]
    docs_df = documents(spark, rows, "features", "given", "is_trusted")
    trusted_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [None, 0, *range(0, 900, 4)]], "doc_id long"
    )
    model = fit_quality_model(with_features(docs_df), trusted_df, max_examples=300)
    assert model.prior == pytest.approx(0.75, abs=0.03)
    assert_same_rows(
        filter_by_quality(docs_df, model, 0.3), docs_df.filter("doc_id % 4 != 3")
    )
    assert model == fit_quality_model(
        with_features(docs_df.repartition(5)), trusted_df, max_examples=300
    )

    edge_cases_df = documents(
        spark,
        [
            (None, text)
            for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_prose(50_000, 0)]
        ],
    )
    scores = [
        row[0] for row in with_features(edge_cases_df).select(model.score()).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[len(EDGE_CASE_TEXTS)]
    assert scores[-1] > 0.3


@pytest.mark.parametrize("first_id", [1000, 2000, 3000])
def test_spam_detection_is_robust_to_small_sample_variance(spark, first_id):
    texts = [
        make_spam(seed) if seed % 4 == 3 else make_prose(40 + seed % 89, seed)
        for seed in range(800)
    ]
    doc_ids = range(first_id, first_id + 800)
    table = pa.table(
        {"doc_id": doc_ids, "features": extract_text_features(pa.array(texts)).tolist()}
    )
    features_df = spark.createDataFrame(table).coalesce(1)
    model = fit_quality_model(
        features_df, features_df.filter("doc_id % 4 < 2"), max_examples=200
    )
    assert_rows(features_df.filter((model.score() >= 0.3) == (col("doc_id") % 4 == 3)))


def test_learns_rare_spam_missing_from_sample(spark):
    def make_features_df(doc_ids, features):
        return spark.createDataFrame(
            pa.table({"doc_id": doc_ids, "features": features.tolist()})
        )

    # Synthetic features: feature 0 indicates common spam and feature 1 indicates rare spam.
    features = np.random.default_rng(0).uniform(0, 0.1, (4000, len(FEATURES)))
    features[3:3900:4, 0] = features[3900:, 1] = 1
    common_df = make_features_df(range(3900), features[:3900])
    # Sampling selects the lowest hash values, so rows with a positive hash stay out of the sample.
    rare_df = make_features_df(range(3900, 4000), features[3900:]).filter(
        xxhash64("doc_id", "features") > 0
    )
    corpus_df = common_df.union(rare_df).coalesce(2)
    trusted_df = common_df.filter("doc_id % 4 = 0")
    sampled_model, full_model = (
        fit_quality_model(corpus_df, trusted_df, size) for size in (1200, 10_000)
    )
    scores = np.array(
        rare_df.select(sampled_model.score(), full_model.score()).collect()
    )
    assert scores[:, 0] == pytest.approx(scores[:, 1], abs=0.1)
    assert scores[:, 0].mean() < 0.5


@pytest.mark.parametrize("rows", [[], [(1, "Some text."), (2, None)]])
def test_scores_are_neutral_without_trusted_documents(spark, rows):
    features_df = with_features(documents(spark, rows))
    model = fit_quality_model(features_df, spark.createDataFrame([(7,)], "doc_id long"))
    assert_rows(features_df.select(model.score()), *[(0.5,)] * len(rows))


def test_doubled_words_are_counted_within_each_text():
    expected_ratios = {
        "So so so so": 3 / 4,
        "so it goes": 0,
        "": 0,
        "goes goes": 1 / 2,
        None: 0,
    }
    actual = extract_text_features(pa.array(list(expected_ratios)))[
        :, FEATURES.index("doubled_words")
    ]
    assert (actual**2).tolist() == pytest.approx(list(expected_ratios.values()))
    assert not extract_text_features(pa.array([""])).any()


def test_prior_is_estimated_from_bins_without_negatives():
    trusted_counts, unlabelled_counts = np.array(
        [[0, 6000, 4000, 0], [3, 3597, 2400, 4000]]
    )
    assert estimate_best_bin_prior(trusted_counts, unlabelled_counts) == pytest.approx(
        0.6
    )


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(0)
    positives, unlabelled = (
        np.c_[rng.normal(size=(n, 30)), np.ones(n)] for n in (20, 200)
    )
    weights = np.array(minimize_risk(positives, unlabelled, prior=0.5))
    positive_loss, unlabelled_loss = (
        np.logaddexp(0, x @ weights).mean() for x in (positives, unlabelled)
    )
    assert unlabelled_loss - 0.5 * positive_loss > -0.01


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.01"
    scores = collect_by_key(quality_scores(spark, str(data_dir)), "doc_id")
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    held_out = [row for row in records(labels_df) if scores[row["doc_id"]]["held_out"]]
    for quality in (0, 1):
        predictions = [
            scores[r["doc_id"]]["predicted"]
            for r in held_out
            if r["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    is_held_out = col("doc_id").isin([row["doc_id"] for row in held_out]).cast("int")
    flipped_df = labels_df.withColumn("quality", col("quality").bitwiseXOR(is_held_out))
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert collect_by_key(quality_scores(spark, str(tmp_path)), "doc_id") == scores
