"""Vocabularies, count vectors and TF-IDF vectors of reviews.

Fitting is one aggregation over the corpus. The vocabulary is capped by design, so vectorising the reviews is a
narrow transformation with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    col,
    concat,
    count_if,
    create_map,
    desc,
    explode,
    first,
    inline,
    lit,
    log,
    split,
)

from reviewloom.functions import text
from reviewloom.functions.arrays import ngrams
from reviewloom.functions.vectors import sparse_indices, sparse_values
from reviewloom.operators import normalize
from reviewloom.operators.stopwords import StopWordList
from reviewloom.plans.layout import with_column_evaluated_once
from reviewloom.plans.lineage import checkpoint
from reviewloom.plans.lookup import LookupTable

MAX_FEATURES = 5000
# The vocabulary is collected to the driver and broadcast, so larger ones are rejected.
VOCABULARY_LIMIT = 1_000_000

NgramRange = tuple[int, int]
UNIGRAMS = (1, 1)
UNIGRAMS_AND_BIGRAMS = (1, 2)
UNIGRAM_COLUMN = "_unigrams"

# Sentinel term added to every review, so its document frequency equals the review count.
_ALL_REVIEWS = ""
# Placeholder term for an empty vocabulary, which MLlib rejects. It never occurs in cleaned text.
_NO_TERM = "<none>"


def entries(vector_column: str = "weights", value_column: str = "weight") -> Column:
    """Explode a sparse vector column into one row per non-zero entry, with ``term_id`` and the value."""
    return inline(
        arrays_zip(sparse_indices(vector_column), sparse_values(vector_column))
    ).alias("term_id", value_column)


def has_terms(vector_column: str = "weights") -> Column:
    return F.size(sparse_indices(vector_column)) > 0


def with_unigrams(reviews: DataFrame, stopwords: StopWordList) -> DataFrame:
    """Add the unigram column, with stop words removed. Skip tokenisation if the column already exists."""
    if UNIGRAM_COLUMN in reviews.columns:
        return reviews
    return stopwords.with_kept_words(
        reviews, UNIGRAM_COLUMN, text.terms(normalize.cleaned_text(reviews))
    )


def _with_terms(
    reviews: DataFrame, stopwords: StopWordList, ngram_sizes: Iterable[int]
) -> DataFrame:
    """Add ``_terms``. Stop words are removed first, so n-grams can span stop words and punctuation."""
    unigrams = with_unigrams(reviews, stopwords)
    return unigrams.withColumn(
        "_terms", concat(*[ngrams(col(UNIGRAM_COLUMN), n) for n in ngram_sizes])
    )


def term_statistics(
    reviews: DataFrame,
    stopwords: StopWordList,
    ngram_range: NgramRange = UNIGRAMS_AND_BIGRAMS,
) -> DataFrame:
    """Return ``(term, cf, df)``: each term's collection and document frequency, for :meth:`TermModel.choose`."""
    terms = col("_terms")
    term_arrays = create_map(
        lit(False), terms, lit(True), array_append(array_distinct(terms), _ALL_REVIEWS)
    )
    return (
        _with_terms(reviews, stopwords, range(ngram_range[0], ngram_range[1] + 1))
        .select(explode(term_arrays).alias("once_per_review", "terms"))
        .select("once_per_review", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            count_if(~col("once_per_review")).alias("cf"),
            count_if("once_per_review").alias("df"),
        )
    )


@dataclass(frozen=True)
class TermModel:
    """A fitted vocabulary, ``(term, term_id, cf, df, idf, n_reviews)``. Only that table needs to be saved."""

    vocabulary: DataFrame
    stops: StopWordList

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        stopwords: StopWordList,
        ngram_range: NgramRange = UNIGRAMS_AND_BIGRAMS,
        max_features: int = MAX_FEATURES,
    ) -> TermModel:
        """Fit a vocabulary of the ``max_features`` most frequent terms in the reviews."""
        return cls.choose(
            term_statistics(reviews, stopwords, ngram_range),
            stopwords,
            ngram_range,
            max_features,
        )

    @classmethod
    def choose(
        cls,
        statistics: DataFrame,
        stopwords: StopWordList,
        ngram_range: NgramRange,
        max_features: int = MAX_FEATURES,
    ) -> TermModel:
        """Select a vocabulary from term statistics. Ties are broken and ids assigned in code point order.

        ``idf`` is ``ln((1 + N) / (1 + df)) + 1``. Unlike in MLlib, a term found in every review has non-zero weight.
        """
        term = col("term")
        is_sentinel = term == _ALL_REVIEWS
        term_window = Window.orderBy(term)
        n_reviews = first("df").over(term_window)
        vocabulary = (
            statistics.where(
                is_sentinel | F.size(split(term, " ")).between(*ngram_range)
            )
            .orderBy(is_sentinel.desc(), desc("cf"), term)
            .limit(max_features + 1)
            .select(
                term,
                (count_if(~is_sentinel).over(term_window) - 1)
                .cast("int")
                .alias("term_id"),
                "cf",
                "df",
                (log((1 + n_reviews) / (1 + col("df"))) + 1).alias("idf"),
                n_reviews.alias("n_reviews"),
            )
            .where(~is_sentinel)
        )
        return cls(checkpoint(vocabulary), stopwords)

    @cached_property
    def _entries(self) -> list[Row]:
        rows = self.vocabulary.select("term_id", "term", "idf", "n_reviews").take(
            VOCABULARY_LIMIT + 1
        )
        if len(rows) > VOCABULARY_LIMIT:
            raise ValueError(
                f"A vocabulary may hold at most {VOCABULARY_LIMIT} terms; lower max_features."
            )
        return sorted(rows)

    @property
    def size(self) -> int:
        return len(self._entries)

    @property
    def idf(self) -> np.ndarray:
        """The IDF values, indexed by term id."""
        return np.array([row.idf for row in self._entries] or [0.0])

    @property
    def n_reviews(self) -> int:
        """The number of reviews the vocabulary was fitted on, or 0 if it is empty."""
        return self._entries[0].n_reviews if self._entries else 0

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        """Like ``CountVectorizerModel.from_vocabulary``, but sends the terms in one JVM call instead of one per term."""
        jvm = self.vocabulary.sparkSession._jvm
        joined_terms = "\n".join(row.term for row in self._entries) or _NO_TERM
        java_terms = jvm.org.apache.commons.lang3.StringUtils.split(joined_terms, "\n")
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        return vectorizer.setInputCol("_terms").setOutputCol("_counts")

    def _counted(self, reviews: DataFrame) -> DataFrame:
        ngram_sizes = sorted({row.term.count(" ") + 1 for row in self._entries}) or [1]
        return self._counter.transform(_with_terms(reviews, self.stops, ngram_sizes))

    def with_counts(self, reviews: DataFrame) -> DataFrame:
        """Add ``counts``: the review's sparse term frequency vector."""
        return with_column_evaluated_once(
            self._counted(reviews), "counts", col("_counts")
        ).select(*reviews.columns, "counts")

    def with_weights(self, reviews: DataFrame) -> DataFrame:
        """Add ``weights``: the review's L2-normalised sparse TF-IDF vector, all zeros if it has no vocabulary terms."""
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf), inputCol="_counts", outputCol="_raw"
        )
        normalized = Normalizer(inputCol="_raw", outputCol="_unit").transform(
            idf_scaler.transform(self._counted(reviews))
        )
        return with_column_evaluated_once(normalized, "weights", col("_unit")).select(
            *reviews.columns, "weights"
        )

    def with_term(self, df: DataFrame) -> DataFrame:
        """Add ``term`` with an inner join to the vocabulary on ``term_id``."""
        return self._names.join(df, "term_id", "inner")

    @cached_property
    def _names(self) -> LookupTable:
        return LookupTable.of_stored(self.vocabulary.select("term_id", "term"))

    def bag_of_words(self, reviews: DataFrame) -> DataFrame:
        """Return ``(review_id, term, term_id, tf)`` for each vocabulary term in each review."""
        counts = self.with_counts(reviews).select("review_id", entries("counts", "tf"))
        return self.with_term(counts).select(
            "review_id", "term", "term_id", col("tf").cast("long").alias("tf")
        )

    def tfidf(self, reviews: DataFrame) -> DataFrame:
        """Return ``(review_id, term, weight)`` for each vocabulary term in each review."""
        weights = self.with_weights(reviews).select("review_id", entries())
        return self.with_term(weights).select("review_id", "term", "weight")
