"""Review table queries: profiling, sampling, rating summaries and feed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs import loading
from reviewloom.operators import reviews
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.storage import OutputFolder


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review table's columns with their types and non-null counts."""
    raw_reviews = Dataset(spark, data_dir).table_as_stored("product_reviews")
    return loading.profile_reviews(raw_reviews, OutputFolder.fresh(spark, "profile"))


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 2,000 reviews."""
    return reviews.sample_rows(
        Dataset(spark, data_dir).reviews.select("review_id", "rating", "review_text")
    )


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's numeric rating and the sentiment label derived from it."""
    return reviews.with_sentiment(Dataset(spark, data_dir).reviews).select(
        "review_id", "rating_num", "sentiment"
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by raw (scraped) rating value."""
    return reviews.rating_distribution(Dataset(spark, data_dir).reviews)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral and negative reviews."""
    return reviews.sentiment_distribution(Dataset(spark, data_dir).reviews)


def merge_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and edited reviews into the review table and return each row with its merge outcome."""
    dataset = Dataset(spark, data_dir)
    stored_reviews = dataset.table_as_stored("product_reviews")
    review_feed = dataset.table_as_stored("review_feed")
    merged_reviews = loading.merge_review_feed(
        stored_reviews, review_feed, OutputFolder.fresh(spark, "merge")
    )
    return merged_reviews.select(
        "review_id", "product_id", "rating", "review_text", "message_id", "outcome"
    )
