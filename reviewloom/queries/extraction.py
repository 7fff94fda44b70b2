"""Queries for extracting named entities, time expressions and locations from reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs import extraction
from reviewloom.operators import entities, mentions, normalize
from reviewloom.operators.reviews import with_sentiment
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.storage import OutputFolder


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract people, organisations, places, products, dates, amounts and numbers from each sentence."""
    dataset = Dataset(spark, data_dir)
    return entities.extract_entities(
        normalize.explode_sentences(dataset.texts), dataset.lists.gazetteer
    )


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent mentions of each entity type."""
    return entities.top_entities(extract_entities(spark, data_dir))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each entity type."""
    return entities.entity_counts(extract_entities(spark, data_dir))


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ratings of the reviews that mention each brand, product or place."""
    dataset = Dataset(spark, data_dir)
    labelled = with_sentiment(dataset.reviews).select(
        "review_id", "rating_num", "sentiment", "review_text"
    )
    return entities.entity_sentiment(
        entities.extract_entities(
            normalize.explode_sentences(labelled), dataset.lists.gazetteer
        )
    )


def extract_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract durations, years and month-day dates from each review's raw text."""
    return mentions.extract_times(Dataset(spark, data_dir).texts)


def extract_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract known places and retailers from each review's raw text."""
    return mentions.extract_locations(Dataset(spark, data_dir).texts)


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned places and retailers."""
    return mentions.top_locations(extract_locations(spark, data_dir))


def durations_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the waiting and usage durations mentioned in reviews, by category and sentiment."""
    return mentions.durations_by_sentiment(Dataset(spark, data_dir).reviews)


def extract_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job and return the entities, times and locations it wrote for each review."""
    dataset = Dataset(spark, data_dir)
    return extraction.extract_information(
        dataset.texts, dataset.lists, OutputFolder.fresh(spark, "extraction")
    )
