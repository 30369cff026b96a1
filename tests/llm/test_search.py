"""MaxScore top-k search matches brute-force scoring exactly."""

import math

import numpy as np
import pytest

from resow.llm import queries, search
from resow.sources.tables import create_local_df
from tests.llm.corpus import read_corpus_table, sorted_rows, write_corpus

SCHEMA = "vec_id long, weights array<long>"


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, weights, strict=False)), vec_id)
            for vec_id, weights in candidate_rows
            if vec_id != query_id
        )
        hits += [
            (query_id, n, vec_id, -score)
            for n, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted_rows(hits)


@pytest.mark.parametrize(
    ("low", "high", "density"),
    [(-30, 30, 1), (-1, 2, 1), (0, 9, 0.1), (-9, 0, 1), (0, 1, 1)],
)
def test_shards_and_blocks_merge_to_exact_ranking(spark, low, high, density):
    rng = np.random.default_rng(3)
    weights = rng.integers(low, high, (700, 16)) * (rng.random((700, 16)) < density)
    weights[200:450] = weights[0]
    rows = list(zip(rng.permutation(700).tolist(), weights.tolist(), strict=True))
    query_rows = [*rows[::17], (-1, [1] * 16)]
    result = search.top_k(
        create_local_df(spark, query_rows, SCHEMA),
        create_local_df(spark, rows, SCHEMA),
        7,
        300,
        16,
    )
    assert sorted_rows(result) == brute_force_top_k(query_rows, rows, 7)


def test_returns_only_pairs_above_threshold():
    rng = np.random.default_rng(4)
    query_weights = rng.integers(-9, 9, (40, 12)) * 1.0
    postings = rng.integers(-9, 9, (12, 200)) * 1.0
    thresholds = np.append(rng.integers(-300, 900, 39), -np.inf)
    query, candidate, score = search.find_pairs_above_threshold(
        query_weights, postings, thresholds
    )
    scores = query_weights @ postings
    assert np.array_equal([query, candidate], np.nonzero(scores > thresholds[:, None]))
    assert np.array_equal(score, scores[query, candidate])


def test_non_essential_postings_are_read_only_for_competitive_candidates():
    reads = []

    class SpyArray(np.ndarray):
        __rmatmul__ = None

        def take(self, *args, **kwargs):
            reads.append(np.asarray(self).take(*args, **kwargs))
            return reads[-1]

    rng = np.random.default_rng(5)
    query_weights = np.floor(rng.random((30, 32)) ** 8 * 100)
    postings = rng.integers(0, 50, (32, 400)) * 1.0
    scores = query_weights @ postings
    thresholds = np.sort(scores)[:, -6]
    query, candidate, _ = search.find_pairs_above_threshold(
        query_weights, postings.view(SpyArray), thresholds
    )
    assert np.array_equal([query, candidate], np.nonzero(scores > thresholds[:, None]))
    assert 0 < sum(part.size for part in reads) < len(query_weights) * postings.size / 4


def test_handles_ragged_large_null_and_duplicate_vectors(spark):
    rows = [
        (1, [2**31, 1]),
        (2, [2**31 - 1, 5, 7]),
        (3, [2**31 - 1, 6]),
        (4, []),
        (5, [-3]),
    ]
    vectors = create_local_df(
        spark, [*rows, rows[0], rows[1], (None, [1]), (6, None)], SCHEMA
    )
    colliding_df = vectors.selectExpr("*", "1 AS shard", "'x' AS score")
    assert sorted_rows(
        search.top_k(colliding_df, colliding_df, 20)
    ) == brute_force_top_k(rows, rows, 20)


def test_overflowing_scores_are_clamped_to_long_range(spark):
    vectors = create_local_df(
        spark, [(1, [2**62]), (2, [-(2**62)]), (3, [2**62])], SCHEMA
    )
    result = search.top_k(vectors.filter("vec_id = 1"), vectors, 2)
    assert sorted_rows(result) == [(1, 1, 3, 2**63 - 1), (1, 2, 2, -(2**63))]


def test_invalid_embeddings_are_excluded(spark, tmp_path):
    invalid = [(20, None), (40, [1, None]), (3, [math.nan, 1]), (4, [1, -math.inf])]
    data_dir = write_corpus(
        tmp_path, embeddings=[(0, [0.5, -0.01]), (1, [0.26, 1]), *invalid]
    )
    assert sorted_rows(queries.nearest_embeddings(spark, data_dir)) == [
        (0, 1, 1, 32 * 16 - 64)
    ]


def test_sample_embedding_neighbours_match_brute_force(spark, small_dir):
    rows = [
        (n, [math.floor(64 * x) for x in xs])
        for n, xs in read_corpus_table(small_dir, "embeddings")
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert sorted_rows(queries.nearest_embeddings(spark, small_dir)) == expected
