"""Part-of-speech (POS) tags, entity chunks, dependency arcs and parse trees for review sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs import grammar
from reviewloom.operators import (
    coverage,
    dependencies,
    entities,
    normalize,
    phrase_grammar,
    tagging,
)
from reviewloom.operators.reviews import with_sentiment
from reviewloom.plans.layout import TOKEN_SORT_WEIGHT, repartition_by_keys
from reviewloom.plans.lineage import checkpoint
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.storage import OutputFolder


def _tag_reviews(reviews: DataFrame, dataset: Dataset) -> DataFrame:
    return tagging.tag_tokens(
        normalize.explode_sentences(reviews), dataset.lists.tag_lexicon
    )


def _extract_dependency_arcs(reviews: DataFrame, dataset: Dataset) -> DataFrame:
    return dependencies.dependency_pairs(
        _tag_reviews(
            repartition_by_keys(reviews, "review_id", weight=TOKEN_SORT_WEIGHT), dataset
        )
    )


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sentence and assign POS tags using the tag lexicon."""
    dataset = Dataset(spark, data_dir)
    return _tag_reviews(dataset.texts, dataset)


def pos_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most frequent POS tags in the cleaned reviews."""
    dataset = Dataset(spark, data_dir)
    return tagging.pos_distribution(dataset.texts, dataset.lists.tag_lexicon)


def chunk_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive proper nouns into chunks and label those found in the gazetteer."""
    dataset = Dataset(spark, data_dir)
    return entities.chunk_entities(
        _tag_reviews(dataset.texts, dataset), dataset.lists.gazetteer
    )


def dependency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link tokens to their syntactic heads using local POS tag rules."""
    dataset = Dataset(spark, data_dir)
    return _extract_dependency_arcs(dataset.texts, dataset).drop("tag")


def opinion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature-adjective pairs per category, overall and in positive and negative reviews."""
    dataset = Dataset(spark, data_dir)
    labelled_reviews = with_sentiment(dataset.reviews).select(
        "review_id", "category", "sentiment", "review_text"
    )
    return dependencies.opinion_pairs(
        _extract_dependency_arcs(labelled_reviews, dataset)
    )


def match_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether a small phrase grammar accepts each sentence, and the parse tree if it does."""
    return phrase_grammar.match_grammar(
        normalize.explode_sentences(Dataset(spark, data_dir).texts)
    )


def word_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words or names missing from each of the dictionary, tag lexicon and gazetteer."""
    dataset = Dataset(spark, data_dir)
    word_lists = dataset.lists
    word_counts = checkpoint(
        normalize.word_counts(dataset.texts, word_lists.word_stops)
    )
    chunks = entities.chunk_entities(
        _tag_reviews(dataset.texts, dataset), word_lists.gazetteer
    )
    return coverage.find_word_list_gaps(
        word_counts, chunks, word_lists.dictionary, word_lists.tag_lexicon
    )


def analyze_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grammar stage and count stored sentences, tokens, chunks, arcs, parses and defined words per review."""
    dataset = Dataset(spark, data_dir)
    return grammar.analyze_grammar(
        dataset.texts, dataset.lists, OutputFolder.fresh(spark, "grammar")
    )
