"""Review text queries: cleaning, tokenization, sentence segmentation, stemming, lemmatization and word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs import preprocessing
from reviewloom.operators import normalize, products, trends
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.storage import OutputFolder


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review and strip URLs, markup and special characters."""
    texts = Dataset(spark, data_dir).texts
    return texts.select("review_id", normalize.cleaned_text(texts).alias("cleaned"))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cleaned review into word, number and punctuation tokens."""
    return normalize.explode_tokens(Dataset(spark, data_dir).texts)


def segment_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review's raw text into sentences."""
    return normalize.explode_sentences(Dataset(spark, data_dir).texts)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's content words: the alphabetic tokens that are not stop words."""
    dataset = Dataset(spark, data_dir)
    return normalize.explode_content_words(dataset.texts, dataset.lists.word_stops)


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every content word with its Porter stem."""
    return normalize.with_stem(remove_stopwords(spark, data_dir))


def lemmatize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every content word with its noun lemma."""
    return normalize.with_lemma(
        remove_stopwords(spark, data_dir), Dataset(spark, data_dir).lists.lemmas
    )


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's cleaned text, tokens, content words, stems, lemmas and sentences, stored for later jobs."""
    dataset = Dataset(spark, data_dir)
    stored = preprocessing.preprocess_reviews(
        dataset.reviews, dataset.lists, OutputFolder.fresh(spark, "preprocess")
    )
    return stored.select("review_id", *normalize.PREPROCESSED_COLUMNS)


def stem_vs_lemma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus word with its count, stem and lemma, to compare stemming with lemmatization."""
    dataset = Dataset(spark, data_dir)
    return normalize.stem_vs_lemma(
        normalize.word_counts(dataset.texts, dataset.lists.word_stops),
        dataset.lists.lemmas,
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 lemmas that customers use most."""
    dataset = Dataset(spark, data_dir)
    counts = normalize.word_counts(dataset.texts, dataset.lists.word_stops)
    return normalize.top_words(normalize.lemma_counts(counts, dataset.lists.lemmas))


def word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of reviews containing each keyword, over consecutive tenths of the corpus."""
    dataset = Dataset(spark, data_dir)
    return trends.word_trends(
        dataset.texts,
        trends.key_word_spellings(dataset.lists.word_stops, dataset.lists.lemmas),
    )


def monthly_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of reviews containing each keyword, by category and month posted."""
    dataset = Dataset(spark, data_dir)
    return trends.monthly_word_trends(
        dataset.reviews,
        trends.key_word_spellings(dataset.lists.word_stops, dataset.lists.lemmas),
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's ratings, sentiment and most frequent words in negative reviews."""
    dataset = Dataset(spark, data_dir)
    return products.product_scorecard(
        dataset.reviews, dataset.lists.word_stops, dataset.lists.lemmas
    )


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly spikes in negative reviews, with the words that became more frequent."""
    dataset = Dataset(spark, data_dir)
    return products.detect_complaint_spikes(
        dataset.reviews, dataset.lists.word_stops, dataset.lists.lemmas
    )
