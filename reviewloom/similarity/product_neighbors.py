"""Exact nearest neighbour search among reviews of the same product."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    inline,
    size,
    xxhash64,
)

from reviewloom.operators.term_vectors import TermModel
from reviewloom.plans.lineage import checkpoint_and_sum
from reviewloom.plans.lookup import LookupTable
from reviewloom.similarity.blocks import SLACK, TIE_TOLERANCE, Matches
from reviewloom.similarity.buckets import BucketSearch, Crowding
from reviewloom.similarity.copies import search_without_copies
from reviewloom.similarity.packed_terms import TermPacking, packed_rows

# Products with more rows than fit in this many tiles are searched with prefix filtering.
_TILES_PER_PRODUCT = 4


def _add_suffix_norms(
    batches: Iterator[pa.RecordBatch], packing: TermPacking
) -> Iterator[pa.RecordBatch]:
    """Add term ``indices`` and suffix norms (``reaches``): the L2 norm over each term and all more common terms."""
    for batch in batches:
        block = packing.vectors(batch)
        row_indices = block.owners()
        idf_order = np.lexsort(
            (block.features, packing.idf[block.features], row_indices)
        )
        cum_squares = np.concatenate([[0], np.cumsum(block.values[idf_order] ** 2)])
        suffix_norms = np.empty(len(row_indices))
        suffix_norms[idf_order] = np.sqrt(
            cum_squares[1:] - cum_squares[block.offsets[row_indices]] + TIE_TOLERANCE
        )
        for name, values in {
            "indices": block.features.astype(np.int32),
            "reaches": suffix_norms,
        }.items():
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(block.offsets.astype(np.int32), values)
            )
        yield batch


def _search_with_prefix_filter(
    vectors: DataFrame, n_vectors: int, searcher: BucketSearch
) -> DataFrame:
    """Use prefix filtering to find candidate matches that include each review's best match within its product.

    Reviews with the same highest-weighted term are compared first to get a cosine lower bound (``floor``). Any better
    pair is then found in the bucket of its rarest shared term. Its cosine is at most the product of the two suffix
    norms at that term, so the large buckets of common terms are mostly pruned. A vector is not shuffled to a bucket
    where it cannot improve a match as either a probe or a candidate.
    """

    @arrow_udf("int")
    def get_top_term(terms: pa.Array) -> pa.Array:
        block = searcher.packing.vectors(pa.record_batch({"terms": terms}))
        weight_order = np.lexsort((block.values, block.owners()))
        return pa.array(block.features[weight_order[block.offsets[1:] - 1]], pa.int32())

    by_top_term = Crowding.of(
        vectors.withColumn("bucket", xxhash64("product_id", get_top_term("terms")))
    ).in_pieces()
    lower_bounds = (
        searcher.within(by_top_term, n_vectors)
        .groupBy("review_id")
        .agg(F.max("cosine").alias("floor"))
    )

    schema_with_norms = (
        f"{vectors.schema.toDDL()}, indices array<int>, reaches array<double>"
    )
    vectors_with_norms, n_entries = checkpoint_and_sum(
        vectors.mapInArrow(
            partial(_add_suffix_norms, packing=searcher.packing), schema_with_norms
        )
        .join(lower_bounds, "review_id", "left")
        .fillna(0.0, ["floor"]),
        size("indices"),
    )
    by_term = vectors_with_norms.select(
        "*", inline(arrays_zip("indices", "reaches")).alias("term_id", "reach")
    )
    candidates = by_term.withColumn("bucket", xxhash64("product_id", "term_id"))
    required_norm = (col("floor") - SLACK) / col("reach")
    bounds = [
        F.min(required_norm).alias("least_needed"),
        F.max("reach").alias("most_offered"),
        count("*").alias("size"),
    ]
    eligible_buckets = (
        candidates.groupBy("bucket")
        .agg(*bounds)
        .where("size > 1 AND least_needed <= most_offered")
    )
    with_bounds = LookupTable.of(eligible_buckets, uses="size").join(
        candidates, "bucket", "inner", spread_by=["review_id"]
    )
    probes = with_bounds.where(required_norm <= col("most_offered"))
    return searcher.between(
        probes, with_bounds.where("reach >= least_needed"), n_entries
    )


def nearest_review_in_product(reviews: DataFrame, model: TermModel) -> DataFrame:
    """Find each review's nearest neighbour within its product by TF-IDF cosine similarity.

    Returns ``(review_id, product_id, neighbor_id, cosine)``. Ties are broken by the smallest id, and reviews that share
    no term with another are omitted. A product that fits in a few tiles is searched as a single bucket; larger
    products use prefix filtering.
    """
    searcher = BucketSearch(1, Matches.best_or_tied, TermPacking(model.idf))

    def search(vectors: DataFrame, n_vectors: int) -> DataFrame:
        products = Crowding.of(
            vectors.withColumn("bucket", col("product_id")), _TILES_PER_PRODUCT
        )
        matches = searcher.between(
            products.uncrowded(), products.uncrowded(), n_vectors
        )
        if products.n_crowded:
            matches = matches.union(
                _search_with_prefix_filter(
                    products.crowded(), products.n_crowded, searcher
                )
            )
        return (
            matches.withColumn(
                "best", F.max("cosine").over(Window.partitionBy("review_id"))
            )
            .where(col("cosine") >= col("best") - TIE_TOLERANCE)
            .groupBy("review_id")
            .agg(
                F.min("neighbor_id").alias("neighbor_id"),
                F.max("cosine").alias("cosine"),
            )
            .join(vectors, "review_id")
            .select("review_id", "product_id", "neighbor_id", "cosine")
        )

    vectors = packed_rows(
        reviews.where(col("product_id").isNotNull()), model, "product_id"
    )
    return search_without_copies(
        vectors, "review_id", ["product_id", "terms"], 1, search
    )
