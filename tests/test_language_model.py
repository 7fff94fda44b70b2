import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from reviewloom.operators import ngrams
from reviewloom.plans.lineage import checkpoint
from reviewloom.plans.settings import BROADCAST_BYTES, ROWS_PER_KEY
from reviewloom.queries import language as language_queries
from reviewloom.queries import language_sql
from tests.support import make_df, to_sorted_rows, run_sql


def make_sequences_df(spark, *lines):
    return make_df(
        spark,
        list(enumerate(map(str.split, lines))),
        "review_id bigint, tokens_sw array<string>",
    )


def make_prompts_df(spark, *lines):
    return make_sequences_df(spark, *lines).toDF("prompt_id", "words")


@pytest.fixture(scope="module")
def training(spark):
    lines = (
        "fast delivery today",
        "fast delivery yesterday",
        "slow delivery today",
        "short one",
    )
    return ngrams.filter_min_tokens(make_sequences_df(spark, *lines))


def test_generated_text_follows_model_and_is_consistent_across_plans(
    spark, cramped_spark, odd_dir
):
    next_words_by_context = defaultdict(set)
    for _, context, word, _, _ in to_sorted_rows(
        run_sql(odd_dir, language_sql.NGRAM_MODEL)
    ):
        next_words_by_context[context].add(word)

    def get_candidates(words):
        context = next(
            suffix
            for suffix in (" ".join(words[-2:]), " ".join(words[-1:]), "")
            if suffix in next_words_by_context
        )
        return next_words_by_context[context] - {"<s>", "</s>"}

    rows = to_sorted_rows(language_queries.generate_text(spark, odd_dir))
    assert [row[:2] for row in rows] == [
        row[:2] for row in to_sorted_rows(run_sql(odd_dir, language_sql.KNOWN_PROMPTS))
    ]
    for _, prompt, generated, n_added in rows:
        words, n_prompt_words = generated.split(), len(prompt.split())
        assert (
            words[:n_prompt_words] == prompt.split()
            and len(words) == n_prompt_words + n_added
        )
        assert all(
            words[index] in get_candidates(words[:index])
            for index in range(n_prompt_words, len(words))
        )
        assert n_added == 12 or not get_candidates(words)
    assert (
        to_sorted_rows(language_queries.generate_text(cramped_spark, odd_dir)) == rows
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_vocabulary_sizes_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
    SELECT ['category', 'all'][grouping(category) + 1], category, ord, count(*), count(DISTINCT ngram)
    FROM ({language_sql.UNPADDED_NGRAMS}) JOIN product_reviews USING (review_id) GROUP BY ord, ROLLUP (category)
    """
    exact = to_sorted_rows(run_sql(data_dir, sql))
    estimated = to_sorted_rows(
        language_queries.approx_vocabulary_sizes(spark, data_dir)
    )
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.03, abs=1
    )


@pytest.mark.parametrize(
    "tables, min_share", [("medium", 0.0002), ("medium", 0.002), ("odd", 0.0002)]
)
def test_approx_frequent_ngrams_are_within_error_bounds(request, tables, min_share):
    dataset = request.getfixturevalue(tables)
    sql = f"SELECT ord, ngram FROM ({language_sql.UNPADDED_NGRAMS}) WHERE ord > 1"
    occurrences = to_sorted_rows(run_sql(dataset.folder, sql))
    exact_counts = Counter(occurrences)
    totals = Counter(order for order, _ in occurrences)
    corpus_df = ngrams.word_sequences(dataset.texts, dataset.lists.word_stops)
    frequent_df = ngrams.approx_frequent_ngrams(corpus_df, min_share=min_share)
    estimates = {}
    for order, ngram, estimate, total in frequent_df.collect():
        assert total == totals[order]
        assert (
            0
            <= estimate - exact_counts[order, ngram]
            <= min_share / 2 * total
            <= exact_counts[order, ngram]
        )
        estimates[order, ngram] = estimate
    assert {
        key for key, n in exact_counts.items() if n >= min_share * totals[key[0]]
    } <= set(estimates)
