"""Preprocess raw review text into cleaned text, tokens, content words, stems, lemmas and sentences.

Any ``PREPROCESSED_COLUMNS`` already present in the input are reused. The stored output of :func:`preprocess` can
therefore be passed anywhere raw reviews are expected, which avoids recomputing those columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    length,
    posexplode,
    struct,
)

from reviewloom.functions import stemming, text
from reviewloom.functions.arrays import collect_in_order, let, coalesce_array
from reviewloom.operators.stopwords import StopWordList
from reviewloom.plans.layout import with_column_evaluated_once
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.ranking import top_k
from reviewloom.plans.settings import BROADCAST_BYTES

PREPROCESSED_COLUMNS = (
    "cleaned",
    "tokens",
    "tokens_sw",
    "stemmed",
    "lemmatized",
    "sentences",
)

# Word length limit, and the maximum size in bytes of a (word, count, stem) row for a word within that limit.
_LONGEST_USUAL_WORD, _STEM_ROW_BYTES = 20, 64


def _existing_column_or(reviews: DataFrame, name: str, default: Column) -> Column:
    return col(name) if name in reviews.columns else default


def cleaned_text(reviews: DataFrame) -> Column:
    """Return a column of cleaned review text."""
    return _existing_column_or(reviews, "cleaned", text.clean(col("review_text")))


def review_tokens(reviews: DataFrame) -> Column:
    """Return a column of the word, number and punctuation tokens in the cleaned text."""
    return _existing_column_or(reviews, "tokens", text.tokens(cleaned_text(reviews)))


def review_words(reviews: DataFrame) -> Column:
    """Return a column of alphabetic tokens. Stop words are included unless ``tokens_sw`` already exists."""
    return _existing_column_or(
        reviews, "tokens_sw", text.alphabetic_tokens(cleaned_text(reviews))
    )


def review_sentences(reviews: DataFrame) -> Column:
    """Return a column of the sentences in the raw review text."""
    return _existing_column_or(reviews, "sentences", text.sentences("review_text"))


def get_attribute_columns(reviews: DataFrame) -> list[str]:
    """Return all columns except the raw and preprocessed text. They are passed through when a review is exploded."""
    return [
        name
        for name in reviews.columns
        if name not in ("review_text", *PREPROCESSED_COLUMNS)
    ]


def explode_tokens(reviews: DataFrame) -> DataFrame:
    """Return one row per token with the review's attributes, ``pos`` and ``token``."""
    return reviews.select(
        *get_attribute_columns(reviews),
        posexplode(review_tokens(reviews)).alias("pos", "token"),
    )


def explode_sentences(reviews: DataFrame) -> DataFrame:
    """Return one row per sentence with the review's attributes, ``sent_id`` and ``sentence``."""
    return reviews.select(
        *get_attribute_columns(reviews),
        posexplode(review_sentences(reviews)).alias("sent_id", "sentence"),
    )


def with_content_words(reviews: DataFrame, stop_words: StopWordList) -> DataFrame:
    """Add ``tokens_sw``: the alphabetic tokens that are not stop words."""
    if "tokens_sw" in reviews.columns:
        return reviews
    return stop_words.with_kept_words(reviews, "tokens_sw", review_words(reviews))


def explode_content_words(reviews: DataFrame, stop_words: StopWordList) -> DataFrame:
    """Return one row per content word with the review's attributes, ``pos`` (index in ``tokens_sw``) and ``word``."""
    tokenized_reviews = with_content_words(reviews, stop_words)
    return tokenized_reviews.select(
        *get_attribute_columns(reviews), posexplode("tokens_sw").alias("pos", "word")
    )


def word_counts(reviews: DataFrame, stop_words: StopWordList) -> DataFrame:
    """Return ``(word, n)`` with the number of occurrences of each content word."""
    return (
        explode_content_words(reviews, stop_words)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )


def with_stem(words: DataFrame) -> DataFrame:
    """Add the Porter ``stem`` of each row's lower-case ASCII ``word``, e.g. "happily" -> "happili", "caring" -> "care".

    Each step is a separate operator. Spark compiles them into one loop with a method per step, whereas a single
    generated method would be too large for the JVM to optimise.
    """
    stemmed = words.withColumn("stem", col("word"))
    for step in stemming.STEPS:
        stemmed = with_column_evaluated_once(stemmed, "stem", step(col("stem")))
    return with_column_evaluated_once(
        stemmed, "stem", stemming.final_stem(col("word"), col("stem"))
    )


def with_lemma(words: DataFrame, lemmas: LookupTable) -> DataFrame:
    """Add the noun ``lemma`` of each row's ``word``, falling back to the word itself if it is not in the dictionary."""
    return lemmas.join(words, "word").select(
        *words.columns, coalesce("lemma", "word").alias("lemma")
    )


def _stem_expr(word: Column) -> Column:
    """Build :func:`with_stem` as one expression for use in arrays. It runs without codegen, so use it for rare words."""
    return let(
        reduce(let, stemming.STEPS, word), lambda stem: stemming.final_stem(word, stem)
    )


def _with_stemmed(tokenized_reviews: DataFrame, stems: LookupTable) -> DataFrame:
    """Add ``stemmed`` from a ``(word, n, stem)`` table. If it is large, look up frequent words and stem the rest inline."""
    if stems.is_small:
        return stems.with_mapped(
            tokenized_reviews,
            "stemmed",
            "tokens_sw",
            ("word", "stem"),
            lambda word: word,
        )
    max_broadcast_rows = (
        BROADCAST_BYTES.read(tokenized_reviews.sparkSession) // _STEM_ROW_BYTES
    )
    frequent_words = (
        stems.table.where(length("word") <= _LONGEST_USUAL_WORD)
        .orderBy(desc("n"), "word")
        .limit(max_broadcast_rows)
    )
    return LookupTable.of(frequent_words).with_mapped(
        tokenized_reviews, "stemmed", "tokens_sw", ("word", "stem"), _stem_expr
    )


def _with_joined_lemmas(tokenized_reviews: DataFrame, lemmas: LookupTable) -> DataFrame:
    """Add ``lemmatized`` by exploding ``tokens_sw`` and joining, for a dictionary that is too large to broadcast.

    The full review row is attached to its first exploded word. Grouping by the unique ``review_id`` then reconstructs
    the review without a second scan, and preserves reviews that have no words or text.
    """
    review_struct = struct(*tokenized_reviews.columns)
    entries = arrays_zip(
        coalesce_array(col("tokens_sw")).alias("word"),
        array(review_struct).alias("review"),
    )
    words = tokenized_reviews.select(
        "review_id", posexplode(entries).alias("pos", "entry")
    )
    return (
        with_lemma(words.select("review_id", "pos", "entry.*"), lemmas)
        .groupBy("review_id")
        .agg(
            collect_list("review")[0].alias("review"),
            collect_in_order("lemma", "pos").alias("lemmas"),
        )
        .select("review.*", array_compact("lemmas").alias("lemmatized"))
    )


def with_lemmatized(
    reviews: DataFrame, stop_words: StopWordList, lemmas: LookupTable
) -> DataFrame:
    """Add ``tokens_sw`` and ``lemmatized``, a parallel array of its lemmas."""
    tokenized_reviews = with_content_words(reviews, stop_words)
    if "lemmatized" in tokenized_reviews.columns:
        return tokenized_reviews
    if lemmas.is_small:
        return lemmas.with_mapped(
            tokenized_reviews,
            "lemmatized",
            "tokens_sw",
            ("word", "lemma"),
            lambda word: word,
        )
    return _with_joined_lemmas(tokenized_reviews, lemmas)


def preprocess(
    reviews: DataFrame,
    stop_words: StopWordList,
    lemmas: LookupTable,
    stems: LookupTable | None = None,
) -> DataFrame:
    """Add all ``PREPROCESSED_COLUMNS`` to the reviews. No text is shuffled for word lists of typical size.

    Each distinct word is stemmed once. Pass ``stems`` to reuse a precomputed ``(word, n, stem)`` table of all words.
    """
    stems = stems or LookupTable.of(with_stem(word_counts(reviews, stop_words)))
    cleaned = with_column_evaluated_once(reviews, "cleaned", cleaned_text(reviews))
    normalized = _with_stemmed(with_lemmatized(cleaned, stop_words, lemmas), stems)
    preprocessed = normalized.withColumns(
        {"tokens": review_tokens(cleaned), "sentences": review_sentences(cleaned)}
    )
    return preprocessed.select(
        *get_attribute_columns(reviews), "review_text", *PREPROCESSED_COLUMNS
    )


def stem_vs_lemma(counts: DataFrame, lemmas: LookupTable) -> DataFrame:
    """Add each word's ``stem`` and ``lemma``, and an ``agree`` flag that is true when they are equal."""
    stems_and_lemmas = with_stem(with_lemma(counts, lemmas))
    return stems_and_lemmas.select(
        *counts.columns, "stem", "lemma", (col("stem") == col("lemma")).alias("agree")
    )


def lemma_counts(counts: DataFrame, lemmas: LookupTable) -> DataFrame:
    """Aggregate the output of :func:`word_counts` by lemma, returning ``(word, n)``."""
    return (
        with_lemma(counts, lemmas)
        .groupBy(col("lemma").alias("word"))
        .agg(F.sum("n").alias("n"))
    )


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return ``(rank, word, n)`` for the ``k`` most frequent words or lemmas in ``counts``."""
    return top_k(counts, k, [desc("n"), "word"])
