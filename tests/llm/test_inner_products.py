import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reviewloom.llm.inner_products import (
    _find_candidates_by_coordinates,
    _TileSearch,
    _Vectors,
    top_inner_products,
)
from tests.llm import plain
from tests.support import assert_same_rows, make_df


def table(spark, rows, element_type="bigint"):
    return make_df(spark, rows, f"id bigint, vector array<{element_type}>")


def make_clustered_vectors(n_vectors, norm_sigma):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(6, 8))[rng.integers(6, size=n_vectors)] + rng.normal(
        0, 0.1, (n_vectors, 8)
    )
    return 20 * directions * rng.lognormal(0, norm_sigma, (n_vectors, 1))


def as_vectors(matrix):
    sorted_by_norm = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    return _Vectors(
        np.arange(len(matrix)), np.linalg.norm(sorted_by_norm, axis=1), sorted_by_norm
    )


@pytest.mark.parametrize(
    "element, spread_of_lengths", [("bigint", 0.01), ("bigint", 1.5), ("double", 0.3)]
)
def test_search_matches_brute_force(spark, element, spread_of_lengths):
    matrix = make_clustered_vectors(400, spread_of_lengths).astype(
        int if element == "bigint" else float
    )
    if element == "bigint":
        matrix[::3] = matrix[0]
    items = list(enumerate(matrix.tolist()))
    session = spark.newSession()
    session.conf.set("spark.reviewloom.tileRows", "64")
    queries = [*items[::7], (-1, (-matrix[5]).tolist())]
    input_dfs = table(session, queries, element), table(session, items, element)
    result_df = top_inner_products(*input_dfs, 5, skip_own_id=True, bucket_rows=16)
    assert_same_rows(
        result_df, plain.top_k_inner_products(queries, items, 5, skip_own_id=True)
    )


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_vectors_ties_and_duplicate_rows(session, k):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [-2.0]),
        (5, [1.0, 3.0, 9.0]),
        (0, [1.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = table(session, valid_rows + invalid_rows, "double").withColumns(
        {"row": lit(0), "length": lit("x")}
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, k, bucket_rows=2),
        plain.top_k_inner_products(valid_rows, valid_rows, k),
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    queries = [(0, [2**30, 1])]
    items = [(item_id, [2**30, item_id]) for item_id in range(9)]
    result_df = top_inner_products(
        table(spark, queries), table(spark, items), 2, bucket_rows=3
    )
    assert sorted(result_df.collect()) == [(0, 1, 8, 2**60 + 8), (0, 2, 7, 2**60 + 7)]


def test_empty_queries_or_items_return_no_rows(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df, 3).collect()
        == top_inner_products(empty_df, non_empty_df, 3).collect()
        == []
    )


def test_coordinate_filter_prunes_most_pairs_without_false_negatives():
    vectors = as_vectors(make_clustered_vectors(300, 0.1))
    unit_vectors = vectors.matrix / vectors.lengths[:, None]
    candidate_pairs = set(
        zip(*_find_candidates_by_coordinates(vectors, np.full(300, 0.97), vectors))
    )
    assert (
        set(zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.97))) <= candidate_pairs
    )
    assert len(candidate_pairs) < 0.25 * 300**2


def test_skips_bucket_when_norm_bound_is_below_threshold():
    vectors = as_vectors(make_clustered_vectors(50, 0.1))
    score_thresholds = 1.01 * vectors.lengths * vectors.lengths[0]
    assert not list(
        _TileSearch(5, 50, 8, False, False)._candidates(
            vectors, score_thresholds, vectors
        )
    )
