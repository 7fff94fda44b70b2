"""Test exact nearest-neighbor search on skewed data, where one product has most of the reviews."""

import numpy as np
from pyspark.sql.functions import lit

from reviewloom.operators.term_vectors import TermModel
from reviewloom.plans.settings import TILE_ROWS
from reviewloom.similarity.product_neighbors import nearest_review_in_product
from tests.support import assert_same_rows, texts


def test_per_term_search_in_skewed_product_matches_brute_force(spark, odd):
    session = spark.newSession()
    session.conf.set(TILE_ROWS.key, 16)
    word_ids_by_review = np.random.default_rng(0).integers(12, size=(600, 5))
    reviews_df = texts(
        session,
        *[
            " ".join(f"w{word_id}" for word_id in word_ids)
            for word_ids in word_ids_by_review
        ],
    )
    model = TermModel.fit(reviews_df, odd.lists.term_stops)
    matrix = np.array(
        [
            row.weights.toArray()
            for row in model.with_weights(reviews_df).orderBy("review_id").collect()
        ]
    )
    similarities = matrix @ matrix.T - 2 * np.eye(len(matrix))
    expected = [
        (n, 7, int(np.argmax(row >= row.max() - 1e-9)), float(row.max()))
        for n, row in enumerate(similarities)
    ]
    assert_same_rows(
        nearest_review_in_product(reviews_df.withColumn("product_id", lit(7)), model),
        expected,
    )
