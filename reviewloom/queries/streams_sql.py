"""DuckDB SQL for the final results of ``queries.streams``, computed over the full feed as a single batch."""

from reviewloom.queries.extraction_sql import (
    LOCATION_PATTERN,
    TIME_PATTERN,
    select_mentions,
)
from reviewloom.queries.language_sql import PERPLEXITY_COLUMNS, select_scored_trigrams
from reviewloom.queries.reviews_sql import LATEST_FEED_VERSIONS, select_labelled_reviews
from reviewloom.queries.words_sql import KEY_WORDS, cleaned, lemmas, select_top_lemmas

_MESSAGES = "SELECT DISTINCT * FROM review_feed"
# Alias message_id to review_id, the key the shared SQL fragments expect, so each message is a separate document.
_MESSAGE_TEXTS = "SELECT DISTINCT message_id AS review_id, review_text FROM review_feed"
_CURRENT_REVIEWS = select_labelled_reviews(
    f"SELECT * FROM ({LATEST_FEED_VERSIONS}) WHERE review_text IS NOT NULL"
)


def _key_by_message_id(subquery: str) -> str:
    return f"SELECT * RENAME (review_id AS message_id) FROM ({subquery})"


CURRENT_PREPROCESSED_REVIEWS = f"""
SELECT review_id, message_id, cleaned, coalesce(found, []) AS lemmatized, sentiment
FROM ({cleaned(_CURRENT_REVIEWS)})
LEFT JOIN (SELECT review_id, list(lemma ORDER BY pos) AS found FROM ({lemmas(_CURRENT_REVIEWS)}) GROUP BY ALL) USING (review_id)
"""

DAILY_SENTIMENT = f"""
SELECT posted_at::DATE AS posted_day, category, sentiment, count(*) AS n_reviews, avg(rating_num) AS mean_rating
FROM ({_CURRENT_REVIEWS}) WHERE posted_at IS NOT NULL GROUP BY ALL
"""

TOP_MESSAGE_LEMMAS = select_top_lemmas(_MESSAGE_TEXTS)

WORD_SHARES_BY_WINDOW = f"""
WITH windows AS (
    SELECT message_id, posted_at::DATE - unnest(range(7))::INT AS window_start
    FROM ({_MESSAGES}) WHERE review_text IS NOT NULL AND posted_at IS NOT NULL
), found AS (SELECT DISTINCT review_id AS message_id, lemma AS word, true AS used FROM ({lemmas(_MESSAGE_TEXTS)}))
SELECT window_start, word, count(*) AS n_messages, count(used) AS n_with_word, n_with_word / n_messages AS share
FROM (SELECT *, unnest((SELECT list(word) FROM ({KEY_WORDS}))) AS word FROM windows)
LEFT JOIN found USING (message_id, word) GROUP BY window_start, word
"""

MESSAGE_MENTIONS = f"""
SELECT message_id, kind, idx, review_id, mention FROM (
    SELECT *, 'time' AS kind FROM ({_key_by_message_id(select_mentions(_MESSAGE_TEXTS, TIME_PATTERN))})
    UNION ALL SELECT *, 'location' FROM ({_key_by_message_id(select_mentions(_MESSAGE_TEXTS, LOCATION_PATTERN))})
) JOIN ({_MESSAGES}) USING (message_id)
"""

MESSAGE_PERPLEXITY = f"""
SELECT message_id, review_id, {PERPLEXITY_COLUMNS}
FROM ({_key_by_message_id(select_scored_trigrams(_MESSAGE_TEXTS))}) JOIN ({_MESSAGES}) USING (message_id)
GROUP BY message_id, review_id
"""
