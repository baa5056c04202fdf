import math
import random

import numpy as np

from finishline.llm.search import BlockIndex, quantize, top_inner_products
from tests.llm.corpora import make_dataframe, sort_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, corpus, k) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in top_k
        ]
    return sorted(results)


def test_top_k_matches_brute_force_with_multiple_tiles_and_ties(spark):
    rng = random.Random(3)
    rows = [
        (n, [3, 3, -1] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)])
        for n in rng.sample(range(-500, 500), 300)
    ]
    queries_df = make_dataframe(spark, rows[:90], VECTOR_SCHEMA)
    corpus_df = make_dataframe(spark, rows, VECTOR_SCHEMA)
    result_df = top_inner_products(
        queries_df, corpus_df, k=5, block_rows=4, tile_rows=64
    )
    assert sort_rows(result_df) == brute_force_top_k(rows[:90], rows, 5)


def test_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-100, 100, (100, 16))
    vectors = (
        np.repeat(centroids, 32, axis=0) + rng.integers(-5, 5, (3200, 16))
    ).astype(float)
    index = BlockIndex(np.arange(3200), vectors, block_rows=32)
    _, _, scores = index.search(vectors[::160], k=5)
    assert (
        scores.tolist()
        == (-np.sort(-vectors[::160] @ vectors.T)[:, :5]).ravel().tolist()
    )
    assert index.blocks_scored < 0.05 * 20 * 100

    duplicates_index = BlockIndex(np.arange(3200), np.ones((3200, 4)), block_rows=32)
    assert duplicates_index.search(np.ones((1, 4)), k=5)[1].tolist() == [0, 1, 2, 3, 4]
    assert duplicates_index.blocks_scored == 1


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**30), 3])]
    vectors_df = make_dataframe(spark, rows, VECTOR_SCHEMA)
    assert sort_rows(
        top_inner_products(vectors_df, vectors_df, k=5)
    ) == brute_force_top_k(rows, rows, 5)


def test_handles_edge_case_embeddings(spark):
    rows = [
        (0, [1.0, -0.001], "x"),
        (0, [1.0, -0.001], "x"),
        (1, [0.5], None),
        (1, [0.5], None),
        (2, [], "x"),
        (3, [3e38, 0.0], "x"),
        (None, [9.0, 9.0], "x"),
        *(
            (9, vector, "x")
            for vector in (None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf])
        ),
    ]
    vectors_df = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=5)
    assert sort_rows(result_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 32768),
        (0, 3, 1, 32768),
        (0, 4, 2, 0),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), k=5).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df, k=5).isEmpty()
