import math
import random
from collections import Counter

import pytest

from forecourt.llm import queries
from forecourt.llm.top_k import MAX_SCORE, quantize, top_k
from tests.compare import assert_same_table
from tests.llm.corpus import collect_multiset, run_sql, with_clashing_columns


def search(spark, rows, k, **tile_options):
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = quantize(with_clashing_columns(embeddings))
    return collect_multiset(
        top_k(vectors.filter("vec_id % 5 = 0"), vectors, k, **tile_options), "*"
    )


def compute_reference_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in values])
        for vec_id, values in rows
        if None not in (vec_id, values)
        and all(x is not None and math.isfinite(x) for x in values)
    ]
    results = Counter()
    for query_id, query in (row for row in vectors if row[0] % 5 == 0):
        scores = (
            (n, sum(a * b for a, b in zip(query, v)))
            for n, v in vectors
            if n != query_id
        )
        ranked = sorted(
            (-max(min(score, MAX_SCORE), -MAX_SCORE), n) for n, score in scores
        )
        results.update(
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )
    return results


@pytest.mark.parametrize("k", [1, 7])
def test_matches_reference_with_ties_across_tiles(strained, k):
    rng = random.Random(k)
    rows = [
        (n, [rng.choice([-0.5, 0, 0.001, 0.5, 30]) for _ in range(3)])
        for n in range(200)
    ]
    rows += [(n, [rng.gauss(0, 9) for _ in range(3)]) for n in range(-200, 0)]
    rows += [(n, [31.0, 31.0, 31.0]) for n in range(200, 400)]
    rows = [(n, list(map(float, values))) for n, values in rows]
    assert search(
        strained, rows, k, queries_per_tile=40, candidates_per_tile=90
    ) == compute_reference_top_k(rows, k)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [(0, [1.0, -0.001]), (0, [1.0, -0.001]), (1, [2.0]), (1, [2.0]), (2, [])]
    rows += [(3, [-1.0, 1.0, 5.0])]
    rows += [
        (5, None),
        (10, [1.0, None]),
        (15, [math.nan, 1.0]),
        (6, [math.inf]),
        (None, [9.0]),
    ]
    rows += [
        (20, [0.0, 0.0]),
        (25, [1e6 + 0.1, 3e6]),
        (26, [3e6 + 0.3, 1e6]),
        (30, [3e38, -3e38]),
    ]
    for k in 2, 50:
        assert search(spark, rows, k) == compute_reference_top_k(rows, k)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert not search(spark, rows, 5)


def test_query_matches_reference_sql(spark, sample_dir):
    embeddings = queries.read_table(spark, sample_dir, "embeddings")
    expected = run_sql(queries.TOP_INNER_PRODUCTS_SQL, embeddings=embeddings)
    assert_same_table(queries.top_inner_products(spark, sample_dir), expected)
