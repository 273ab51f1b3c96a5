import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from plumecast.llm import jobs, sql
from plumecast.llm.vector_blocks import Bar, Shard
from plumecast.llm.vector_search import top_k
from tests.llm.corpora import sort_rows, run_sql, write_corpus


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def deduplicate_non_null(rows: list[tuple]) -> set[tuple]:
        return {
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if vec_id is not None and vector is not None
        }

    neighbors = []
    for query_id, query in deduplicate_non_null(queries):
        eligible = [
            (vec_id, vector)
            for vec_id, vector in deduplicate_non_null(candidates)
            if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbors)


def frame(spark, rows: list[tuple]):
    conflicting_cols = dict.fromkeys(
        ["score", "rank", "tile", "version", "part", "is_query"], lit("clash")
    )
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumns(
        conflicting_cols
    )


@pytest.mark.parametrize(
    ("k", "block_size", "shard_components"),
    [(5, 32, 2**22), (3, 4, 240), (700, 1, 2000)],
)
def test_top_k_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, k, block_size, shard_components
):
    vectors = np.random.default_rng(0).integers(-3, 4, (600, 6))
    vectors[::3] = vectors[0]
    edge_cases = [
        (-7, [1, 2]),
        (700, []),
        (707, [0] * 6),
        (None, [9] * 6),
        (714, None),
        (7, [3] * 6),
        (721, [2**27 + 1] * 6),
    ]
    rows = [
        *enumerate(vectors.tolist()),
        (0, vectors[0].tolist()),
        (722, [2**27 + 3] * 6),
        *edge_cases,
    ]
    queries = [row for row in rows if (row[0] or 0) % 7 == 0] + [
        (9000, [1, -1, 1, -1, 1, -1, 5, 5])
    ]
    result_df = top_k(
        frame(spark, queries), frame(spark, rows), k, block_size, shard_components
    )
    assert sort_rows(result_df.collect()) == brute_force_top_k(queries, rows, k)


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 100, (16, 24))[
        rng.integers(16, size=4096)
    ] + rng.integers(-3, 4, (4096, 24))
    shard = Shard.build(np.arange(4096), vectors, 16)
    hits, threshold, blocks_scored = shard.search(
        np.arange(50), vectors[:50], 5, Bar.lowest(50)
    )
    scores = vectors[:50] @ vectors.T
    scores[range(50), range(50)] = -(2**40)
    assert (
        hits.ids.reshape(50, 5).tolist()
        == np.argsort(-scores, axis=1, kind="stable")[:, :5].tolist()
    )
    assert threshold.scores.tolist() == np.sort(scores)[:, -5].tolist()
    assert blocks_scored < 0.25 * 50 * len(shard.ids)


def test_search_over_identical_vectors_scores_only_lowest_id_block():
    shard = Shard.build(np.arange(2000), np.ones((2000, 4), np.int64), 8)
    hits, _, blocks_scored = shard.search(
        np.array([1]), np.ones((1, 4), np.int64), 3, Bar.lowest(1)
    )
    assert (hits.ids.tolist(), blocks_scored) == ([0, 2, 3], 1)


def test_nearest_vectors_floors_components_and_drops_invalid_vectors(spark, tmp_path):
    valid_rows = [
        (0, [0.5, -0.001]),
        (50, [-1.0, 0.3]),
        (-100, [0.25, 0.25]),
        (3, [0.5, -0.001]),
        (4, [1e4, 2.0]),
    ]
    invalid_rows = [
        (100, None),
        (150, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    data_dir = write_corpus(tmp_path, [], embeddings=valid_rows + invalid_rows)
    vectors = [
        (vec_id, [math.floor(256 * float(np.float32(x))) for x in vector])
        for vec_id, vector in valid_rows
    ]
    expected = brute_force_top_k(vectors[:3], vectors, 5)
    assert sort_rows(jobs.nearest_vectors(spark, data_dir).collect()) == expected
    assert (
        sort_rows(
            row.values() for row in run_sql(sql.NEAREST_VECTORS, data_dir).to_pylist()
        )
        == expected
    )


def test_score_overflow_error_includes_vector_id(spark, tmp_path):
    with pytest.raises(PySparkException, match="vector 50 exceed 64 bits"):
        jobs.nearest_vectors(
            spark, write_corpus(tmp_path, [], embeddings=[(50, [1e30]), (1, [1.0])])
        ).collect()


def test_top_k_is_empty_without_queries_or_eligible_candidates(spark):
    single_df = frame(spark, [(1, [1])])
    empty_df = frame(spark, [])
    assert [
        top_k(*dfs).count()
        for dfs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    expected = [
        row.values() for row in run_sql(sql.NEAREST_VECTORS, sample_dir).to_pylist()
    ]
    assert (
        sort_rows(jobs.nearest_vectors(spark, sample_dir).collect())
        == sort_rows(expected)
        != []
    )
