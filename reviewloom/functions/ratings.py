"""Parse scraped ratings and map them to sentiment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count, count_if, trim, when

POSITIVE = "Positive"
NEUTRAL = "Neutral"
NEGATIVE = "Negative"
SENTIMENTS = (POSITIVE, NEUTRAL, NEGATIVE)

# Stricter than a cast, which would also accept "4d", "NaN" and "Infinity".
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_rating(rating: Column) -> Column:
    """Parse a rating as a double, ignoring surrounding spaces. Return null unless it is a plain decimal number."""
    trimmed = trim(rating.cast("string"))
    return when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def rating_to_sentiment(
    rating: Column, min_positive: float = 4, max_negative: float = 2
) -> Column:
    """Map a numeric rating to a sentiment label. Null ratings are neutral."""
    return (
        when(rating >= min_positive, POSITIVE)
        .when(rating <= max_negative, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def sentiment_counts(*sentiments: str) -> list[Column]:
    """Return count aggregates such as ``n_positive`` for the given ``sentiment`` labels (default: all three)."""
    return [
        count_if(col("sentiment") == label).alias(f"n_{label.lower()}")
        for label in sentiments or SENTIMENTS
    ]


def rating_summary() -> list[Column]:
    """Return aggregates for labelled reviews: ``n_reviews``, one count per sentiment and ``mean_rating``."""
    return [
        count("*").alias("n_reviews"),
        *sentiment_counts(),
        avg("rating_num").alias("mean_rating"),
    ]
