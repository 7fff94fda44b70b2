"""Streaming jobs, each run until all available ``review_feed`` data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs.language import store_ngram_model
from reviewloom.operators import language_model, trends
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.storage import OutputFolder
from reviewloom.streaming.feed import FeedJob, read_feed
from reviewloom.streaming.messages import Mentions, ReviewScores, TopWords, WordTrends
from reviewloom.streaming.reviews import DailySentiment, PreprocessUpsert


def _run_feed_job(job: FeedJob, dataset: Dataset) -> DataFrame:
    return job.catch_up(read_feed(dataset.spark, dataset.path("review_feed")))


def stream_preprocess_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, lemmatise, label and upsert the latest version of each review in the feed."""
    dataset = Dataset(spark, data_dir)
    return _run_feed_job(
        PreprocessUpsert(OutputFolder.fresh(spark, "current-reviews"), dataset.lists),
        dataset,
    )


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review counts and mean ratings per day, category and sentiment, accounting for edits."""
    return _run_feed_job(
        DailySentiment(OutputFolder.fresh(spark, "daily-sentiment")),
        Dataset(spark, data_dir),
    )


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent lemmas in the incoming messages."""
    dataset = Dataset(spark, data_dir)
    return _run_feed_job(
        TopWords(OutputFolder.fresh(spark, "top-words"), dataset.lists), dataset
    )


def stream_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of incoming messages containing each keyword over seven-day sliding windows."""
    dataset = Dataset(spark, data_dir)
    keyword_forms = trends.key_word_spellings(
        dataset.lists.word_stops, dataset.lists.lemmas
    )
    return _run_feed_job(
        WordTrends(OutputFolder.fresh(spark, "word-trends"), keyword_forms), dataset
    )


def stream_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract time and location mentions from the deduplicated incoming messages."""
    return _run_feed_job(
        Mentions(OutputFolder.fresh(spark, "mentions")), Dataset(spark, data_dir)
    )


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy and perplexity of each incoming message under the stored corpus model."""
    dataset = Dataset(spark, data_dir)
    folder = OutputFolder.fresh(spark, "scores")
    model = store_ngram_model(dataset.texts, dataset.lists.word_stops, folder)
    return _run_feed_job(
        ReviewScores(
            folder, dataset.lists.word_stops, language_model.probability_table(model)
        ),
        dataset,
    )
