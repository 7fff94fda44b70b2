"""DuckDB SQL for the results of ``queries.reviews``."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

REVIEWS_WITH_TEXT = "SELECT * FROM product_reviews WHERE review_text IS NOT NULL"

LATEST_FEED_VERSIONS = """
SELECT * FROM review_feed WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC, message_id DESC) = 1
"""


def select_labelled_reviews(reviews_sql: str) -> str:
    """Build SQL that adds ``rating_num`` and ``sentiment`` columns to the given reviews."""
    return f"""
SELECT *,
    CASE WHEN regexp_full_match(trim(rating, ' '), '{NUMBER_PATTERN}')
         THEN try_cast(rating AS DOUBLE) END AS rating_num,
    CASE WHEN rating_num >= 4 THEN 'Positive' WHEN rating_num <= 2 THEN 'Negative' ELSE 'Neutral' END AS sentiment
FROM ({reviews_sql})
"""


LABELLED_REVIEWS = select_labelled_reviews(REVIEWS_WITH_TEXT)

RATING_SUMMARY_COLUMNS = """
    count(*) AS n_reviews,
    count(*) FILTER (sentiment = 'Positive') AS n_positive,
    count(*) FILTER (sentiment = 'Neutral') AS n_neutral,
    count(*) FILTER (sentiment = 'Negative') AS n_negative,
    avg(rating_num) AS mean_rating
"""

SENTIMENT_LABELS = f"SELECT review_id, rating_num, sentiment FROM ({LABELLED_REVIEWS})"

RATING_DISTRIBUTION = f"""
SELECT rating, count(*) AS n, (row_number() OVER (ORDER BY rating))::INT AS rank
FROM ({REVIEWS_WITH_TEXT}) WHERE rating IS NOT NULL
GROUP BY rating QUALIFY sum(n) OVER () > 10
"""

SENTIMENT_DISTRIBUTION = f"""
SELECT sentiment, count(*) AS n FROM ({LABELLED_REVIEWS}) GROUP BY sentiment QUALIFY sum(count(rating)) OVER () > 10
"""

MERGED_REVIEWS = f"""
WITH versions AS (
    SELECT * FROM product_reviews UNION ALL BY NAME SELECT * FROM ({LATEST_FEED_VERSIONS})
)
SELECT review_id, product_id, rating, review_text, message_id,
    CASE WHEN message_id IS NULL THEN 'kept'
         WHEN count(*) OVER (PARTITION BY review_id) = 2 THEN 'updated' ELSE 'inserted' END AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC, message_id NULLS FIRST) = 1
"""
