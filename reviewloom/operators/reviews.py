"""Normalisation, sampling, profiling and sentiment labelling of reviews."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from reviewloom.functions import ratings
from reviewloom.functions.text import build_alternation_pattern
from reviewloom.plans.lineage import checkpoint, checkpoint_and_sum
from reviewloom.plans.ranking import with_range_chunks, with_exclusive_prefix_sum

# The text and rating columns are each detected as the first column whose lower-cased name contains a keyword.
TEXT_KEYWORDS = ("review", "body", "text", "comment", "description")
RATING_KEYWORDS = ("rating", "stars", "score", "overall")

# Minimum number of ratings needed to report a meaningful distribution.
MIN_RATED = 11
_DRAW_RANGE = 2**53


def _quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_reviews(
    df: DataFrame,
    text_column: str | None = None,
    rating_column: str | None = None,
    key_column: str | None = None,
) -> DataFrame:
    """Convert a table to the ``(review_id, review_text, rating)`` schema that the other operators expect.

    Unspecified text and rating columns are detected by keyword, and the text falls back to the first column. Without a
    ``key_column``, monotonically increasing ids are generated and checkpointed to keep them stable.
    """
    candidate_columns = [name for name in df.columns if name != key_column]

    def detect_column(keywords: Sequence[str]) -> str | None:
        return next(
            (
                name
                for name in candidate_columns
                if re.search(build_alternation_pattern(keywords), name.lower())
            ),
            None,
        )

    text = text_column or detect_column(TEXT_KEYWORDS) or candidate_columns[0]
    rating = rating_column or detect_column(RATING_KEYWORDS)
    reviews = df.select(
        (_quoted_column(key_column) if key_column else monotonically_increasing_id())
        .cast("long")
        .alias("review_id"),
        _quoted_column(text).alias("review_text"),
        (_quoted_column(rating) if rating else lit(None))
        .cast("string")
        .alias("rating"),
    )
    return drop_null_text(reviews if key_column else checkpoint(reviews))


def drop_null_text(reviews: DataFrame) -> DataFrame:
    """Drop rows with a null ``review_text`` and cast that column to string."""
    text = col("review_text")
    return reviews.where(text.isNotNull()).withColumn(
        "review_text", text.cast("string")
    )


def head_rows(df: DataFrame, n: int, order_by: str = "review_id") -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``."""
    return df.orderBy(order_by).limit(n)


def sample_rows(
    df: DataFrame,
    n: int | None = 2000,
    seed: int = 42,
    key_column: str = "review_id",
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are at most ``n`` or ``n`` is unset.

    Selects the rows with the smallest seeded hash of the unique ``key_column``, so the result is independent of
    partitioning and row order. A hash pre-filter leaves about ``2 * n`` rows to sort, and is relaxed if too few pass.
    Pass ``n_rows`` if the row count is already known.
    """
    if not n:
        return df
    key_hash = pmod(xxhash64(lit(seed), key_column), lit(_DRAW_RANGE))
    fraction = (2 * n + 100) / max(1, df.count() if n_rows is None else n_rows)
    while fraction < 1:
        candidates, n_candidates = checkpoint_and_sum(
            df.where(key_hash < int(fraction * _DRAW_RANGE)), lit(1)
        )
        if n_candidates >= n:
            return candidates.orderBy(key_hash, key_column).limit(n)
        fraction *= 2
    return df.orderBy(key_hash, key_column).limit(n)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type, total row count and non-null count."""
    column_profiles = [
        struct(
            lit(position).alias("column_no"),
            lit(name).alias("column_name"),
            lit(dtype).alias("dtype"),
            count("*").alias("n_rows"),
            count(_quoted_column(name)).alias("n_non_null"),
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    return df.agg(array(*column_profiles).alias("profile")).select(inline("profile"))


def with_sentiment(
    reviews: DataFrame, min_positive: float = 4, max_negative: float = 2
) -> DataFrame:
    """Add ``rating_num`` and its ``sentiment`` label. Missing and unparseable ratings are neutral."""
    rated = reviews.withColumn("rating_num", ratings.parse_rating(col("rating")))
    return rated.withColumn(
        "sentiment",
        ratings.rating_to_sentiment(col("rating_num"), min_positive, max_negative),
    )


def rating_distribution(reviews: DataFrame, min_rated: int = MIN_RATED) -> DataFrame:
    """Return ``(rating, n, rank)`` per raw rating value, ranked by value. Empty with fewer than ``min_rated`` ratings.

    Scraped ratings are free text, so their cardinality may be high.
    """
    counts = (
        reviews.where(col("rating").isNotNull())
        .groupBy("rating")
        .agg(count("*").alias("n"))
    )
    counts, n_rated = checkpoint_and_sum(counts, col("n"))
    chunked = with_range_chunks(counts.where(lit(n_rated >= min_rated)), ["rating"])
    ranked = with_exclusive_prefix_sum(chunked, "rank", lit(1), ["rating"])
    return ranked.select("rating", "n", (col("rank") + 1).cast("int").alias("rank"))


def sentiment_distribution(reviews: DataFrame, min_rated: int = MIN_RATED) -> DataFrame:
    """Return ``(sentiment, n)`` over all reviews. Empty if fewer than ``min_rated`` have a non-null raw rating."""
    totals = with_sentiment(reviews).agg(
        count("rating").alias("n_rated"), *ratings.sentiment_counts()
    )
    count_columns = [
        col(f"n_{label.lower()}").alias(label) for label in ratings.SENTIMENTS
    ]
    wide_counts = totals.where(col("n_rated") >= min_rated).select(*count_columns)
    return wide_counts.unpivot([], list(ratings.SENTIMENTS), "sentiment", "n").where(
        col("n") > 0
    )
