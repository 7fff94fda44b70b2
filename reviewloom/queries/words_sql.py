"""DuckDB SQL equivalents of ``queries.words``."""

from reviewloom.queries.reviews_sql import (
    LABELLED_REVIEWS,
    RATING_SUMMARY_COLUMNS,
    REVIEWS_WITH_TEXT,
)

# The characters with the Unicode property White_Space, for use inside a character class.
WHITE_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

KEY_WORDS = """
SELECT * FROM (VALUES (1, 'great'), (2, 'bad'), (3, 'quality'), (4, 'broken'), (5, 'recommend')) AS t(priority, word)
"""


def cleaned(reviews: str) -> str:
    """Return SQL adding a ``cleaned`` text column to the ``reviews`` subquery."""
    return rf"""
SELECT *, lower(trim(regexp_replace(regexp_replace(regexp_replace(review_text,
    'http[^{WHITE_SPACE}]+|www\.[^{WHITE_SPACE}]+', '', 'g'), '<[^>]+>', '', 'g'), '[^A-Za-z0-9.,!?]+', ' ', 'g')
)) AS cleaned
FROM ({reviews})
"""


def tokens(reviews: str) -> str:
    """Return SQL selecting ``(review_id, pos, token)`` for the ``reviews`` subquery."""
    return rf"""
SELECT review_id, (generate_subscripts(found, 1) - 1)::INT AS pos, unnest(found) AS token FROM (
    SELECT review_id, regexp_extract_all(
        regexp_replace(cleaned, '\b(?:(can)(not)|(gim|lem)(me)|(gon|wan)(na)|(got)(ta))\b', '\1\3\5\7 \2\4\6\8', 'g'),
        '[a-z0-9]+(?:(?:\.[a-z0-9]|,[0-9])[a-z0-9]*)*|\.{{2,}}|[.,!?]'
    ) AS found
    FROM ({cleaned(reviews)})
)
"""


def select_content_words(reviews: str) -> str:
    """Return SQL selecting ``(review_id, pos, word)`` for the content words in the ``reviews`` subquery."""
    return f"""
SELECT review_id, (row_number() OVER (PARTITION BY review_id ORDER BY t.pos) - 1)::INT AS pos, token AS word
FROM ({tokens(reviews)}) AS t
WHERE regexp_full_match(token, '[a-z]+') AND token NOT IN (SELECT word FROM stopwords WHERE list_name = 'token')
"""


def lemmas(reviews: str) -> str:
    """Return SQL selecting ``(review_id, pos, word, lemma)`` for the ``reviews`` subquery."""
    return f"""
WITH words AS MATERIALIZED ({select_content_words(reviews)}),
vocabulary AS (SELECT DISTINCT word FROM words),
irregular AS (SELECT form AS word, lemma FROM lemma_exceptions WHERE pos = 'n'),
rewrites(old, new) AS (VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
    ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
candidates AS (
    SELECT word, word AS lemma FROM vocabulary
    UNION SELECT word, lemma FROM irregular
    UNION SELECT word, left(word, -length(old)) || new
    FROM (SELECT * FROM vocabulary ANTI JOIN irregular USING (word)) JOIN rewrites ON ends_with(word, old)
), chosen AS (
    SELECT word, first(lemma ORDER BY length(lemma), lemma <> word, lemma) AS best
    FROM candidates WHERE lemma IN (SELECT lemma FROM senses WHERE pos = 'n') GROUP BY word
)
SELECT review_id, pos, word, coalesce(best, word) AS lemma FROM words LEFT JOIN chosen USING (word)
"""


def select_top_lemmas(reviews: str) -> str:
    """Return SQL selecting the 20 most frequent lemmas in the ``reviews`` subquery."""
    return f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, lemma))::INT AS rank, lemma AS word, count(*) AS n
FROM ({lemmas(reviews)}) GROUP BY lemma QUALIFY rank <= 20
"""


CLEANED_TEXTS = f"SELECT review_id, cleaned FROM ({cleaned(REVIEWS_WITH_TEXT)})"
TOKENS = tokens(REVIEWS_WITH_TEXT)
CONTENT_WORDS = select_content_words(REVIEWS_WITH_TEXT)
LEMMAS = lemmas(REVIEWS_WITH_TEXT)
TOP_LEMMAS = select_top_lemmas(REVIEWS_WITH_TEXT)

SENTENCES = rf"""
WITH pieces AS (
    SELECT review_id, generate_subscripts(found, 1) AS i, unnest(found) AS piece FROM (
        SELECT review_id, regexp_extract_all(review_text, '[^{WHITE_SPACE}]+[{WHITE_SPACE}]*') AS found
        FROM product_reviews
    )
), marked AS (
    SELECT *, (regexp_matches(piece, '[.!?][''"’”)]*[{WHITE_SPACE}]') AND NOT regexp_matches(piece,
        '(^|[^\pL\p{{Nd}}])(?i:mr|mrs|ms|dr|st|vs|approx|oz|lb|lbs|ft|inc|e\.g|i\.e)\.[{WHITE_SPACE}]'))::INT AS cut
    FROM pieces
), numbered AS (
    SELECT *, (sum(cut) OVER (PARTITION BY review_id ORDER BY i) - cut)::INT AS sent_id FROM marked
)
SELECT review_id, sent_id, regexp_replace(string_agg(piece, '' ORDER BY i), '[{WHITE_SPACE}]+$', '') AS sentence
FROM numbered GROUP BY review_id, sent_id
"""

_LEMMAS_USED = f"SELECT DISTINCT review_id, lemma AS word, true AS used FROM ({LEMMAS})"

WORD_SHARES_BY_BATCH = f"""
WITH used AS MATERIALIZED ({_LEMMAS_USED}),
tracked AS (SELECT word FROM ({KEY_WORDS}) SEMI JOIN used USING (word) ORDER BY priority LIMIT 4),
batches AS (
    SELECT review_id,
        ((row_number() OVER (ORDER BY review_id) - 1) // greatest(1, count(*) OVER () // 10))::INT AS batch
    FROM ({REVIEWS_WITH_TEXT})
)
SELECT word, batch, count(*) AS n_reviews, count(used.used) AS n_with_word, n_with_word / n_reviews AS share
FROM (SELECT *, unnest((SELECT list(word) FROM tracked)) AS word FROM batches) LEFT JOIN used USING (review_id, word)
GROUP BY word, batch
"""

WORD_SHARES_BY_MONTH = f"""
SELECT category, date_trunc('month', posted_at)::DATE AS month_start, word, count(*) AS n_reviews,
    count(used) AS n_with_word, count(used) FILTER (sentiment = 'Negative') AS n_negative_with_word,
    n_with_word / n_reviews AS share
FROM (SELECT *, unnest((SELECT list(word) FROM ({KEY_WORDS}))) AS word FROM ({LABELLED_REVIEWS}))
LEFT JOIN ({_LEMMAS_USED}) USING (review_id, word)
WHERE posted_at IS NOT NULL GROUP BY category, month_start, word
"""

PRODUCT_SCORECARDS = f"""
WITH reviews AS (SELECT * FROM ({LABELLED_REVIEWS}) WHERE product_id IS NOT NULL),
counts AS (
    SELECT product_id, lemma, count(*) AS n FROM reviews JOIN ({LEMMAS}) USING (review_id)
    WHERE sentiment = 'Negative' GROUP BY ALL
), complaints AS (SELECT product_id, list(lemma ORDER BY n DESC, lemma)[1:5] AS words FROM counts GROUP BY ALL)
SELECT product_id, {RATING_SUMMARY_COLUMNS}, coalesce(any_value(words), []) AS complaint_words
FROM reviews LEFT JOIN complaints USING (product_id) GROUP BY product_id
"""

COMPLAINT_SPIKES = f"""
WITH dated AS MATERIALIZED (
    SELECT review_id, product_id, date_trunc('month', posted_at)::DATE AS month_start, sentiment = 'Negative' AS is_bad
    FROM ({LABELLED_REVIEWS}) WHERE posted_at IS NOT NULL
), compared AS MATERIALIZED (
    SELECT product_id, months.month_start, review_id, is_bad, dated.month_start = months.month_start AS is_own
    FROM (SELECT DISTINCT product_id, month_start FROM dated) AS months JOIN dated USING (product_id)
), spikes AS (
    SELECT * FROM (
        SELECT product_id, month_start, count(*) FILTER (is_own) AS n_reviews,
            count(*) FILTER (is_own AND is_bad) AS n_negative, count(*) - n_reviews AS n_other,
            count(*) FILTER (is_bad) - n_negative AS n_other_negative,
            (n_negative / n_reviews - n_other_negative / n_other)
                / sqrt(var_pop(is_bad::INT) * (1 / n_reviews + 1 / n_other)) AS z
        FROM compared GROUP BY product_id, month_start HAVING min(is_bad) <> max(is_bad)
    ) WHERE least(n_reviews, n_other) > 10 AND round(z, 9) >= 3
), rises AS (
    SELECT product_id, month_start, word, sum(CASE WHEN is_own THEN n_other ELSE -n_reviews END) AS rise
    FROM spikes JOIN compared USING (product_id, month_start) JOIN ({_LEMMAS_USED}) USING (review_id) GROUP BY ALL
)
SELECT spikes.*, coalesce(words[1:5], []) AS rising_words FROM spikes LEFT JOIN (
    SELECT product_id, month_start, list(word ORDER BY rise DESC, word) AS words FROM rises WHERE rise > 0 GROUP BY ALL
) USING (product_id, month_start)
"""
