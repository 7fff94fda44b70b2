"""Test approximate similarity searches against brute force. Exact searches are also compared with SQL."""

from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit
from reviewloom.queries import vectors_sql
from reviewloom.similarity.cells import CoarseQuantizer, to_normalized_matrix
from reviewloom.similarity.nearest_vectors import (
    _search_cells,
    approx_nearest_vectors,
    nearest_vectors,
)
from tests.support import make_df, to_sorted_rows, run_sql, texts

SIMILAR_PAIRS = f"""
WITH w AS MATERIALIZED ({vectors_sql.TFIDF_WEIGHTS})
SELECT a.review_id, b.review_id AS neighbor_id, sum(a.weight * b.weight) AS cosine
FROM w AS a JOIN w AS b USING (term) WHERE a.review_id <> b.review_id GROUP BY ALL HAVING round(cosine, 9) >= 0.7
"""
SCENARIOS = [
    ("spark", "medium_dir"),
    ("cramped_spark", "odd_dir"),
    ("spark", "empty_dir"),
]
# These options make most hash buckets exceed the size limit on the first pass.
REHASH_OPTIONS = {"hash_width": 1, "bucket_rows": 2}


@cache
def similar_pairs(data_dir):
    return to_sorted_rows(run_sql(data_dir, SIMILAR_PAIRS))


def count_pairs(probes_df, candidates_df, join_key):
    key_counts = [
        df.groupBy(join_key).count().toDF(join_key, alias)
        for df, alias in ((probes_df, "a"), (candidates_df, "b"))
    ]
    return (
        key_counts[0]
        .join(key_counts[1], join_key)
        .agg(F.sum(col("a") * col("b")))
        .first()[0]
        or 0
    )


def cosines_by_probe(rows):
    cosines = defaultdict(dict)
    for probe_id, neighbor_id, cosine in rows:
        assert neighbor_id not in cosines[probe_id] and neighbor_id != probe_id
        cosines[probe_id][neighbor_id] = cosine
    return cosines


def test_exact_search_prunes_distant_cells_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(rng.normal(size=(12, 16)).repeat(100, axis=0), 0.1).astype(
        np.float32
    )
    embeddings_df = make_df(
        spark,
        list(enumerate(vectors.tolist())),
        "vec_id bigint, embedding array<float>",
    )
    cosines = to_normalized_matrix(vectors) @ to_normalized_matrix(
        vectors
    ).T - 9 * np.eye(len(vectors))

    neighbors = nearest_vectors(embeddings_df).orderBy("vec_id", "rank").collect()
    assert [row.neighbor_id for row in neighbors] == np.argsort(-cosines)[
        :, :5
    ].ravel().tolist()
    probed_cells = CoarseQuantizer.choose(
        embeddings_df, len(vectors), seed=42
    ).within_reach(lit(0.99))
    assert embeddings_df.select(avg(F.size(probed_cells))).first()[0] < 4


def test_approx_search_candidate_pairs_grow_subquadratically(spark, monkeypatch):
    def search_cells_spy(probes_df, candidates_df, k):
        pair_counts[-1] += count_pairs(probes_df, candidates_df, "cell")
        return _search_cells(probes_df, candidates_df, k)

    monkeypatch.setattr(
        "reviewloom.similarity.nearest_vectors._search_cells", search_cells_spy
    )
    pair_counts = []
    vectors = np.random.default_rng(0).normal(size=(10_000, 12)).tolist()
    for size in (1000, 10_000):
        pair_counts.append(0)
        approx_nearest_vectors(
            make_df(
                spark,
                list(enumerate(vectors[:size])),
                "vec_id bigint, embedding array<float>",
            )
        )
    assert pair_counts[1] < 50 * pair_counts[0]
