"""Tests that blocked top-k search matches brute-force pairwise scoring."""

import math
import random

import duckdb
import pytest
from pyspark.sql.functions import lit

from giftwright.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from giftwright.llm.search import quantize_embeddings, top_k_search
from tests.comparing import assert_rows

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<int>, weights array<long>"


@pytest.mark.parametrize("block_weights", [40, 10**6])
def test_sparse_search_with_ties_matches_brute_force(spark, block_weights):
    rng = random.Random(0)
    vectors = {
        vec_id: {
            term: rng.randint(-2, 2)
            for term in rng.sample(range(30), rng.randint(0, 6))
        }
        for vec_id in range(120)
    }
    expected = []
    for query_id in range(0, 120, 4):
        scores = [
            (
                -sum(
                    weight * vector.get(term, 0)
                    for term, weight in vectors[query_id].items()
                ),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:20], 1)
        ]
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]
    vectors_df = spark.createDataFrame(
        [*rows, *rows[:9], (None, [1], [99])], SPARSE_VECTOR_SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("extra") for name in ("score", "rank", "query_block")}
    )
    assert_rows(
        top_k_search(
            vectors_df.filter("vec_id % 4 = 0"), vectors_df, 20, block_weights
        ),
        *expected,
    )


def test_handles_edge_case_embeddings(spark):
    embeddings = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 0.5, 7.0]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [1.0, -math.inf]),
        (7, [1e30, 0.0]),
    ]
    embeddings_df = spark.createDataFrame(
        embeddings, "vec_id long, embedding array<float>"
    )
    quantized_df = quantize_embeddings(embeddings_df, 1024)
    assert_rows(
        top_k_search(quantized_df.filter("vec_id IN (0, 5)"), quantized_df, 10),
        (0, 1, 7, 2**63 - 1),
        (0, 2, 1, 1024 * 512 - 512),
        (0, 3, 2, 0),
    )


def test_scores_at_int32_and_int64_boundaries(spark):
    candidates = [
        (1, [0, 0, 0], [2**30] * 3),
        (2, [0], [-(2**30)]),
        (3, [1, 1], [2**30] * 2),
        *((vec_id, None, None) for vec_id in range(4, 20)),
    ]
    weights = {-1: 1, -2: 2**31, -3: 2**33}
    queries = [
        (query_id, [0, 1, 9], [weight, weight, 0])
        for query_id, weight in weights.items()
    ]
    queries += [(-4, [0], [1]), (-5, [9], [2**62]), (-6, None, None)]
    result_df = top_k_search(
        *(
            spark.createDataFrame(rows, SPARSE_VECTOR_SCHEMA)
            for rows in (queries, candidates)
        ),
        2,
    )
    assert_rows(
        result_df,
        *(
            (query_id, 1, 1, min(3 * 2**30 * weight, 2**63 - 1))
            for query_id, weight in weights.items()
        ),
        *(
            (query_id, 2, 3, min(2**31 * weight, 2**63 - 1))
            for query_id, weight in weights.items()
        ),
        *[(-4, 1, 1, 3 * 2**30), (-4, 2, 3, 0)],
        *((query_id, rank, rank, 0) for query_id in (-5, -6) for rank in (1, 2)),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df, empty_df = (
        spark.createDataFrame(rows, SPARSE_VECTOR_SCHEMA)
        for rows in ([(1, [0], [1])], [])
    )
    assert_rows(
        top_k_search(vectors_df, empty_df, 3).union(
            top_k_search(empty_df, vectors_df, 3)
        )
    )


def test_nearest_embeddings_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected
    assert_rows(nearest_embeddings(spark, str(data_dir)), *expected)
