from collections import Counter

import pytest

from reviewloom.jobs import loading
from reviewloom.operators import reviews
from reviewloom.queries import reviews as review_queries
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import assert_same_rows, make_df, to_sorted_rows


def test_normalize_reviews_accepts_arbitrary_schemas(spark):
    raw_df = make_df(
        spark,
        [(7, "fine", 4), (8, None, 1)],
        "review_id int, `Body.1` string, Stars int",
    )
    assert to_sorted_rows(
        reviews.normalize_reviews(raw_df, key_column="review_id")
    ) == [(7, "fine", "4")]
    assert to_sorted_rows(reviews.normalize_reviews(raw_df).drop("review_id")) == [
        ("7", "4"),
        ("8", "1"),
    ]
    assert to_sorted_rows(
        reviews.normalize_reviews(raw_df.toDF(*"abc"), "b").drop("review_id")
    ) == [("fine", None)]


def test_profile_counts_non_null_values(spark, odd_dir):
    source_rows = EDGE_CASE_TABLES["product_reviews"]
    profile = (
        review_queries.profile_reviews(spark, odd_dir).orderBy("column_no").collect()
    )
    assert [row.n_non_null for row in profile] == [
        len(source_rows) - values.count(None) for values in zip(*source_rows)
    ]
    assert tuple(profile[0])[:4] == (0, "review_id", "bigint", len(source_rows))


def test_profile_handles_empty_table_with_special_characters_in_column_name(spark):
    assert to_sorted_rows(reviews.profile_table(spark.range(0).toDF("a.`b"))) == [
        (0, "a.`b", "bigint", 0, 0)
    ]


def test_profile_writes_preview(odd, output):
    loading.profile_reviews(odd.table("product_reviews"), output)
    assert_same_rows(output.read("preview"), EDGE_CASE_TABLES["product_reviews"][:3])


def test_sample_is_fixed_size_uniform_and_independent_of_partitioning(spark):
    population_df = spark.range(40_000).toDF("review_id")
    sampled_rows = to_sorted_rows(reviews.sample_rows(population_df))
    assert len(set(sampled_rows)) == 2000
    assert all(
        400 <= n <= 600
        for n in Counter(review_id // 10_000 for review_id, in sampled_rows).values()
    )
    assert (
        to_sorted_rows(reviews.sample_rows(population_df.repartition(7)))
        == sampled_rows
    )
    assert to_sorted_rows(reviews.sample_rows(population_df, seed=1)) != sampled_rows


def test_sample_of_small_table_returns_all_reviews_with_text(spark, odd, odd_dir):
    assert_same_rows(
        review_queries.sample_reviews(spark, odd_dir),
        odd.reviews["review_id", "rating", "review_text"],
    )


@pytest.mark.parametrize("n_rated", [10, 11])
def test_distributions_require_at_least_eleven_ratings(spark, n_rated):
    ratings_df = make_df(spark, [("five",)] * n_rated + [(None,)], "rating string")
    assert to_sorted_rows(reviews.rating_distribution(ratings_df)) == (
        [("five", 11, 1)] if n_rated == 11 else []
    )
    assert to_sorted_rows(reviews.sentiment_distribution(ratings_df)) == (
        [("Neutral", 12)] if n_rated == 11 else []
    )


def test_merge_preserves_target_only_columns_quarantines_null_keys_and_is_idempotent(
    odd, output
):
    target_df = odd.table("product_reviews")
    feed_df = odd.table("review_feed")
    merged_df = loading.merge_review_feed(target_df, feed_df, output)
    vote_columns = ["review_id", "helpful_votes"]
    assert_same_rows(
        merged_df.where("outcome <> 'inserted'").select(vote_columns),
        target_df.select(vote_columns),
    )
    assert_same_rows(
        output.read("quarantine"), feed_df.where("review_id IS NULL").distinct()
    )

    remerged_df = loading.merge_review_feed(
        merged_df, feed_df, output.subfolder("again")
    )
    assert_same_rows(
        remerged_df.select(target_df.columns), merged_df.select(target_df.columns)
    )
    assert to_sorted_rows(remerged_df.select("outcome").distinct()) == [("kept",)]
