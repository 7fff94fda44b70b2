"""Word senses, synonyms and the hypernym hierarchy for the review vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs.grammar import write_glossary
from reviewloom.operators import concepts, normalize
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.starter_lists import with_starter_dictionary
from reviewloom.sources.storage import OutputFolder


def _count_words(dataset: Dataset) -> DataFrame:
    return normalize.word_counts(dataset.texts, dataset.lists.word_stops)


def word_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first dictionary sense of each content word, with its definition and examples."""
    dataset = Dataset(spark, data_dir)
    return dataset.lists.dictionary.define(_count_words(dataset))


def word_hypernyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three hypernyms for the first sense of each content word."""
    dataset = Dataset(spark, data_dir)
    return dataset.lists.dictionary.broader_concepts(
        _count_words(dataset), dataset.table("hypernyms")
    )


def word_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to six synonyms for each content word, across all its senses."""
    dataset = Dataset(spark, data_dir)
    return dataset.lists.dictionary.synonyms(_count_words(dataset))


def lookup_default_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a glossary of review words from the small built-in dictionary, for users without a custom dictionary."""
    dataset = Dataset(spark, data_dir)
    return write_glossary(
        dataset.texts,
        with_starter_dictionary(spark, dataset.lists),
        OutputFolder.fresh(spark, "glossary"),
    )


def hypernym_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the hypernym graph, with the distance to each ancestor."""
    return concepts.hypernym_closure(Dataset(spark, data_dir).table("hypernyms"))


def concept_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up noun counts along the hypernym hierarchy to show which concepts the reviews cover."""
    dataset = Dataset(spark, data_dir)
    return concepts.concept_rollup(
        dataset.texts,
        dataset.lists.word_stops,
        dataset.lists.dictionary,
        dataset.table("hypernyms"),
    )


def synonym_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that mention each topic directly or through a synonym, grouped by sentiment."""
    dataset = Dataset(spark, data_dir)
    return concepts.synonym_mentions(
        dataset.reviews,
        dataset.lists.word_stops,
        dataset.lists.lemmas,
        dataset.lists.dictionary,
    )
