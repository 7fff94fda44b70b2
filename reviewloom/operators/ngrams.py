"""Exact and approximate frequencies of unpadded content-word n-grams.

A sequence is a row with a ``tokens_sw`` array. N-grams can span sentence boundaries and removed words, but never rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from reviewloom.functions.arrays import literal_map, ngrams
from reviewloom.operators import normalize
from reviewloom.operators.stopwords import StopWordList
from reviewloom.plans.ranking import top_k_per_group

MIN_SEQUENCE_WORDS = 3

# Number of n-grams listed in a frequency report, by n-gram order.
REPORTED_NGRAMS = {2: 15, 3: 10}

# 2**14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# Sketches are first merged in groups of this many tasks, so that no single task has to merge them all.
_TASKS_PER_MERGE = 256


def filter_min_tokens(
    reviews: DataFrame, min_tokens: int = MIN_SEQUENCE_WORDS
) -> DataFrame:
    """Keep the rows with at least ``min_tokens`` content words in ``tokens_sw``."""
    return reviews.where(size("tokens_sw") >= min_tokens)


def word_sequences(reviews: DataFrame, stop_words: StopWordList) -> DataFrame:
    """Add ``tokens_sw`` and keep the reviews that are long enough for n-gram analysis."""
    return filter_min_tokens(normalize.with_content_words(reviews, stop_words))


def _explode_ngrams(
    sequences: DataFrame, orders: Iterable[int], *passthrough_columns: str
) -> DataFrame:
    ngrams_by_order = create_map(
        *[expr for n in orders for expr in (lit(n), ngrams(col("tokens_sw"), n))]
    )
    ngram_arrays = sequences.select(
        *passthrough_columns, explode(ngrams_by_order).alias("ord", "ngrams")
    )
    return ngram_arrays.select(
        *passthrough_columns, "ord", explode("ngrams").alias("ngram")
    )


def rank_ngram_counts(
    counts: DataFrame, k_by_order: Mapping[int, int] = REPORTED_NGRAMS
) -> DataFrame:
    """Return ``(ord, rank, ngram, n)`` for the most frequent n-grams of each order in ``counts``."""
    filtered_counts = counts.where(col("ord").isin(*k_by_order))
    ranked_counts = top_k_per_group(
        filtered_counts, ["ord"], max(k_by_order.values()), [desc("n"), "ngram"]
    )
    return ranked_counts.where(col("rank") <= literal_map(k_by_order)[col("ord")])


def top_ngrams(
    sequences: DataFrame, k_by_order: Mapping[int, int] = REPORTED_NGRAMS
) -> DataFrame:
    """Count the n-grams in the sequences and return the most frequent, as ranked by :func:`rank_ngram_counts`."""
    counts = (
        _explode_ngrams(sequences, k_by_order)
        .groupBy("ord", "ngram")
        .agg(count("*").alias("n"))
    )
    return rank_ngram_counts(counts, k_by_order)


def _merge_group() -> Column:
    return floor(spark_partition_id() / _TASKS_PER_MERGE)


def approx_vocabulary_sizes(
    sequences: DataFrame, orders: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return ``(scope, category, ord, n_total, n_distinct)`` per category and for the whole corpus (scope ``all``).

    Only HyperLogLog sketches are shuffled. The corpus estimate comes from the union of the per-category sketches.
    """
    scope = when(grouping("category") == 1, "all").otherwise("category")
    merged_sketch = hll_union_agg("sketch")
    return (
        _explode_ngrams(sequences, orders, "category")
        .withColumn("merge_group", _merge_group())
        .groupBy("category", "ord", "merge_group")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64("ngram"), _HLL_BITS).alias("sketch"),
        )
        .groupingSets([["ord", "category"], ["ord"]], "ord", "category")
        .agg(
            scope.alias("scope"),
            F.sum("n").alias("n_total"),
            hll_sketch_estimate(merged_sketch).alias("n_distinct"),
        )
        .select("scope", "category", "ord", "n_total", "n_distinct")
    )


def approx_frequent_ngrams(
    sequences: DataFrame, orders: Sequence[int] = (2, 3), min_share: float = 0.0002
) -> DataFrame:
    """Return ``(ord, ngram, n_estimate, n_total)`` for every n-gram with at least ``min_share`` of its order's total.

    Only frequent-item sketches are shuffled. Estimates never undercount, and overcount by at most
    ``min_share / 2 * n_total``, so n-grams with a share below ``min_share / 2`` are never reported.
    """
    # The sketch's error is at most 3.5 / slots of the total, and it has at least 4 slots per 3 tracked items.
    max_items_tracked = math.ceil(0.75 * 3.5 / (min_share / 2))
    k = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col("ngram"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        _explode_ngrams(sequences, orders)
        .withColumn("merge_group", _merge_group())
        .groupBy("ord", "merge_group")
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("ord")
        .agg(F.sum("n").alias("n_total"), merged_sketch.alias("sketch"))
        .select("ord", inline(frequent_items).alias("ngram", "n_estimate"), "n_total")
        .where(col("n_estimate") >= F.round(col("n_total") * min_share, 6))
    )
