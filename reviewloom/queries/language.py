"""N-gram frequencies and the trigram language model: fitting, scoring and text generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs import language
from reviewloom.operators import feed, language_model, ngrams, prompts
from reviewloom.plans.lineage import store
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.storage import OutputFolder


def _build_word_sequences(dataset: Dataset) -> DataFrame:
    return ngrams.word_sequences(dataset.texts, dataset.lists.word_stops)


def top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent bigrams and the 10 most frequent trigrams."""
    return ngrams.top_ngrams(_build_word_sequences(Dataset(spark, data_dir)))


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bigrams and trigrams with approximate counts, without counting every rare n-gram."""
    return ngrams.approx_frequent_ngrams(
        _build_word_sequences(Dataset(spark, data_dir))
    )


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigram, bigram and trigram counts per category and overall, for model sizing."""
    dataset = Dataset(spark, data_dir)
    return ngrams.approx_vocabulary_sizes(
        ngrams.word_sequences(dataset.reviews, dataset.lists.word_stops)
    )


def lm_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language model's words and special tokens with their counts."""
    return language_model.vocabulary(_build_word_sequences(Dataset(spark, data_dir)))


def fit_ngram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsmoothed unigram, bigram and trigram probabilities from the reviews' content words."""
    return language_model.fit_ngram_model(
        _build_word_sequences(Dataset(spark, data_dir))
    )


def build_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the language model, then return its size, entropy and perplexity."""
    dataset = Dataset(spark, data_dir)
    return language.build_language_model(
        dataset.texts, dataset.lists.word_stops, OutputFolder.fresh(spark, "language")
    )


def update_ngram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's new and edited reviews to the stored model and return the changed n-gram counts."""
    dataset = Dataset(spark, data_dir)
    folder = OutputFolder.fresh(spark, "language")
    stop_words = dataset.lists.word_stops
    base_model_folder = folder.subfolder("before")
    language.store_ngram_model(dataset.texts, stop_words, base_model_folder)
    stored_reviews = dataset.table("product_reviews")
    review_feed = dataset.table("review_feed")
    return language.update_ngram_model(
        base_model_folder,
        stored_reviews,
        review_feed,
        stop_words,
        folder.subfolder("after"),
    )


def score_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of each trigram in the feed's reviews under the stored corpus model."""
    dataset = Dataset(spark, data_dir)
    model = language.store_ngram_model(
        dataset.texts, dataset.lists.word_stops, OutputFolder.fresh(spark, "language")
    )
    feed_sequences = ngrams.word_sequences(
        feed.latest_versions(dataset.table("review_feed")), dataset.lists.word_stops
    )
    return language_model.score_ngrams(
        feed_sequences, language_model.probability_table(model)
    )


def review_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's perplexity under the corpus model, to distinguish formulaic reviews from unusual ones."""
    sequences = _build_word_sequences(Dataset(spark, data_dir))
    scores = language_model.score_ngrams(
        sequences, language_model.fit_probability_table(sequences)
    )
    return language_model.entropy_perplexity(scores, ["review_id"]).drop("n_skipped")


def heldout_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's entropy, perplexity and coverage per category on held-out reviews from the feed."""
    dataset = Dataset(spark, data_dir)
    heldout_reviews = feed.get_new_reviews(
        dataset.table("review_feed"), dataset.table("product_reviews")
    )
    sequences = ngrams.word_sequences(heldout_reviews, dataset.lists.word_stops)
    return language_model.perplexity_by_category(
        sequences, language_model.fit_probability_table(_build_word_sequences(dataset))
    )


def known_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prompts whose words are all in the language model's vocabulary."""
    dataset = Dataset(spark, data_dir)
    in_vocab_prompts = prompts.known_prompts(
        dataset.table("prompts"),
        language_model.vocabulary(_build_word_sequences(dataset)),
    )
    return prompts.describe_prompts(in_vocab_prompts)


def next_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely next words for each in-vocabulary prompt."""
    dataset = Dataset(spark, data_dir)
    return prompts.next_word_suggestions(
        dataset.table("prompts"),
        language_model.fit_ngram_model(_build_word_sequences(dataset)),
    )


def generate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each in-vocabulary prompt with up to 12 words sampled from the model."""
    dataset = Dataset(spark, data_dir)
    ngram_counts = store(
        language_model.count_ngrams(_build_word_sequences(dataset)), "ngram-counts"
    )
    return prompts.generate_text(dataset.table("prompts"), ngram_counts)
