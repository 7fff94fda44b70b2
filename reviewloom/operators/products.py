"""Per-product summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    sqrt,
    trunc,
    when,
)

from reviewloom.functions import ratings
from reviewloom.functions.arrays import collect_in_order, coalesce_array
from reviewloom.operators import normalize
from reviewloom.operators.reviews import with_sentiment
from reviewloom.operators.stopwords import StopWordList
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.ranking import SCORE_DECIMALS, top_k_per_group

_PRODUCT_MONTH_KEYS = ["product_id", "month_start"]


def product_scorecard(
    reviews: DataFrame,
    stop_words: StopWordList,
    lemmas: LookupTable,
    n_complaints: int = 5,
) -> DataFrame:
    """Return each product's review and sentiment counts, mean rating, and most frequent lemmas in negative reviews."""
    labelled_reviews = with_sentiment(reviews.where(col("product_id").isNotNull()))
    negative_reviews = labelled_reviews.where(col("sentiment") == ratings.NEGATIVE)
    words = normalize.explode_content_words(negative_reviews, stop_words).select(
        "review_id", "product_id", "word"
    )
    lemma_counts = (
        normalize.with_lemma(words, lemmas).groupBy("product_id", "lemma").count()
    )
    complaint_words = (
        top_k_per_group(
            lemma_counts, ["product_id"], n_complaints, [desc("count"), "lemma"]
        )
        .groupBy("product_id")
        .agg(collect_in_order("lemma", "rank").alias("complaint_words"))
    )
    return (
        labelled_reviews.groupBy("product_id")
        .agg(*ratings.rating_summary())
        .join(complaint_words, "product_id", "left")
        .withColumn("complaint_words", coalesce_array(col("complaint_words")))
    )


def _find_anomalous_months(
    dated_reviews: DataFrame, min_reviews: int, min_z: float
) -> DataFrame:
    """Find months whose negative review rate exceeds that of the product's other months, by a two-proportion z-test."""
    n, n_negative, n_other, n_other_negative = map(
        col, ("n_reviews", "n_negative", "n_other", "n_other_negative")
    )
    product_window = Window.partitionBy("product_id")
    pooled_rate = (n_negative + n_other_negative) / (n + n_other)
    z = (n_negative / n - n_other_negative / n_other) / sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n + 1 / n_other)
    )
    is_testable = (
        (least(n, n_other) >= min_reviews) & (pooled_rate > 0) & (pooled_rate < 1)
    )
    return (
        dated_reviews.groupBy(*_PRODUCT_MONTH_KEYS)
        .agg(
            count("*").alias("n_reviews"),
            count_if(col("sentiment") == ratings.NEGATIVE).alias("n_negative"),
        )
        .withColumns(
            {
                "n_other": F.sum(n).over(product_window) - n,
                "n_other_negative": F.sum(n_negative).over(product_window) - n_negative,
            }
        )
        .withColumn("z", when(is_testable, z))
        .where(F.round("z", SCORE_DECIMALS) >= min_z)
    )


def detect_complaint_spikes(
    reviews: DataFrame,
    stop_words: StopWordList,
    lemmas: LookupTable,
    min_reviews: int = 11,
    min_z: float = 3.0,
    n_words: int = 5,
) -> DataFrame:
    """Return the months in which a product's negative review rate was unusually high, with their ``rising_words``.

    Lemmas are ranked by the share of the month's reviews that contain them, minus that share in the product's other
    months. Only the reviews of products with a spike are tokenized.
    """
    dated_reviews = with_sentiment(
        reviews.dropna(subset=["product_id", "review_text", "posted_at"])
    )
    dated_reviews = dated_reviews.withColumn(
        "month_start", trunc(col("posted_at").cast("date"), "month")
    )
    spikes = LookupTable.of(_find_anomalous_months(dated_reviews, min_reviews, min_z))

    affected_reviews = LookupTable.of(
        spikes.table.select("product_id").distinct()
    ).join(dated_reviews, "product_id", "semi")
    lemmatized = normalize.with_lemmatized(
        affected_reviews.select("review_id", *_PRODUCT_MONTH_KEYS, "review_text"),
        stop_words,
        lemmas,
    )
    doc_freqs = lemmatized.select(
        *_PRODUCT_MONTH_KEYS, explode(array_distinct("lemmatized")).alias("lemma")
    ).groupBy(*_PRODUCT_MONTH_KEYS, "lemma")
    month_freq = col("count")
    doc_freqs = doc_freqs.count().withColumn(
        "elsewhere",
        F.sum(month_freq).over(Window.partitionBy("product_id", "lemma")) - month_freq,
    )
    # Scale the difference in shares by both denominators to get an integer that can be compared exactly.
    scaled_diff = month_freq.cast("decimal(18)") * col("n_other") - col(
        "elsewhere"
    ).cast("decimal(18)") * col("n_reviews")
    rising_lemmas = (
        spikes.join(doc_freqs, _PRODUCT_MONTH_KEYS, "inner")
        .select(*_PRODUCT_MONTH_KEYS, "lemma", scaled_diff.alias("rise"))
        .where(col("rise") > 0)
    )
    top_lemmas_by_month = top_k_per_group(
        rising_lemmas, _PRODUCT_MONTH_KEYS, n_words, [desc("rise"), "lemma"]
    ).groupBy(*_PRODUCT_MONTH_KEYS)
    spikes_with_words = spikes.table.join(
        top_lemmas_by_month.agg(
            collect_in_order("lemma", "rank").alias("rising_words")
        ),
        _PRODUCT_MONTH_KEYS,
        "left",
    )
    return spikes_with_words.withColumn(
        "rising_words", coalesce_array(col("rising_words"))
    )
