"""DuckDB SQL equivalents of ``queries.vectors``. Similarities are computed by brute force."""

from reviewloom.queries.reviews_sql import (
    LABELLED_REVIEWS,
    LATEST_FEED_VERSIONS,
    REVIEWS_WITH_TEXT,
)
from reviewloom.queries.words_sql import cleaned


def select_term_counts(reviews: str) -> str:
    """Return SQL selecting ``(review_id, term, tf)`` for the unigrams and bigrams in the ``reviews`` subquery."""
    return f"""
WITH found AS (
    SELECT review_id, generate_subscripts(runs, 1) AS i, unnest(runs) AS word
    FROM (SELECT review_id, regexp_extract_all(cleaned, '[a-z0-9]{{2,}}') AS runs FROM ({cleaned(reviews)}))
), kept AS (
    SELECT review_id, word, word || ' ' || lead(word) OVER (PARTITION BY review_id ORDER BY i) AS pair
    FROM found WHERE word NOT IN (SELECT word FROM stopwords WHERE list_name = 'vector')
)
SELECT review_id, term, count(*) AS tf FROM (SELECT review_id, unnest([word, pair]) AS term FROM kept)
WHERE term IS NOT NULL GROUP BY ALL
"""


_N_REVIEWS = f"(SELECT count(*) FROM ({REVIEWS_WITH_TEXT}))"

VOCABULARIES = f"""
WITH totals AS (
    SELECT term, sum(tf)::BIGINT AS cf, count(*) AS df FROM ({select_term_counts(REVIEWS_WITH_TEXT)}) GROUP BY term
), frequent AS (
    SELECT * FROM (SELECT unnest(['bow', 'tfidf']) AS vocab, * FROM totals) WHERE vocab = 'tfidf' OR term NOT LIKE '% %'
    QUALIFY row_number() OVER (PARTITION BY vocab ORDER BY cf DESC, term) <= 5000
)
SELECT vocab, term, (row_number() OVER (PARTITION BY vocab ORDER BY term) - 1)::INT AS term_id, cf, df FROM frequent
"""

BAG_OF_WORDS = f"""
SELECT review_id, term, term_id, tf
FROM ({select_term_counts(REVIEWS_WITH_TEXT)}) JOIN ({VOCABULARIES}) USING (term) WHERE vocab = 'bow'
"""


def weights(reviews: str) -> str:
    """Return SQL selecting ``(review_id, term, weight)`` for ``reviews``, using the corpus TF-IDF model."""
    return f"""
SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM (
    SELECT review_id, term, tf * (ln((1 + {_N_REVIEWS}) / (1 + df)) + 1) AS raw
    FROM ({select_term_counts(reviews)}) JOIN ({VOCABULARIES}) USING (term) WHERE vocab = 'tfidf'
)
"""


TFIDF_WEIGHTS = weights(REVIEWS_WITH_TEXT)
FEED_TFIDF_WEIGHTS = weights(LATEST_FEED_VERSIONS)

_WEIGHTED_TERMS_CTE = f"""
WITH reviews AS ({LABELLED_REVIEWS}),
weighted AS MATERIALIZED (
    SELECT review_id, product_id, category, sentiment, term, weight
    FROM ({TFIDF_WEIGHTS}) JOIN reviews USING (review_id)
)
"""

TOP_TFIDF_TERMS = f"""
SELECT (row_number() OVER (ORDER BY round(mean_weight, 9) DESC, term))::INT AS rank, *
FROM (SELECT term, sum(weight) / {_N_REVIEWS} AS mean_weight FROM ({TFIDF_WEIGHTS}) GROUP BY term) QUALIFY rank <= 20
"""

PRODUCT_TOP_TERMS = f"""{_WEIGHTED_TERMS_CTE},
sizes AS (SELECT product_id, count(*) AS n FROM reviews GROUP BY ALL),
means AS (
    SELECT product_id, term, sum(weight / n) AS mean_weight FROM weighted JOIN sizes USING (product_id) GROUP BY ALL
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY round(mean_weight, 9) DESC, term))::INT AS rank,
    term, mean_weight
FROM means QUALIFY rank <= 5
"""

DISTINCTIVE_PHRASES = f"""{_WEIGHTED_TERMS_CTE},
sizes AS (SELECT sentiment, count(*) AS n FROM reviews GROUP BY ALL),
totals AS (SELECT sentiment, term, sum(weight) AS total FROM weighted GROUP BY ALL),
means AS (
    SELECT sentiment, term, total / n AS mean_inside, coalesce((
        SELECT sum(total) FROM totals AS other WHERE other.term = totals.term AND other.sentiment <> totals.sentiment
    ) / ({_N_REVIEWS} - n), 0) AS mean_outside
    FROM totals JOIN sizes USING (sentiment)
)
SELECT sentiment,
    (row_number() OVER (PARTITION BY sentiment ORDER BY round(mean_inside - mean_outside, 9) DESC, term))::INT AS rank,
    term, mean_inside, mean_outside
FROM means QUALIFY rank <= 20
"""

REVIEW_SIMILARITY_MATRIX = f"""{_WEIGHTED_TERMS_CTE},
chosen AS (SELECT list(review_id ORDER BY review_id)[1:5] AS ids FROM reviews),
cells AS (SELECT review_a, unnest(ids) AS review_b FROM (SELECT unnest(ids) AS review_a, ids FROM chosen))
SELECT review_a, review_b, coalesce(sum(a.weight * b.weight), 0) AS cosine
FROM cells LEFT JOIN weighted AS a ON a.review_id = review_a
LEFT JOIN weighted AS b ON b.review_id = review_b AND b.term = a.term
GROUP BY review_a, review_b
"""

_PHRASES = """
SELECT phrase AS review_id, phrase AS review_text
FROM (VALUES ('fast delivery'), ('poor quality'), ('product quality'), ('great value')) AS t(phrase)
"""

PHRASE_MATCHES = f"""{_WEIGHTED_TERMS_CTE},
cosines AS (
    SELECT p.review_id AS phrase, category, w.review_id, sum(p.weight * w.weight) AS cosine
    FROM ({weights(_PHRASES)}) AS p JOIN weighted AS w USING (term) WHERE category IS NOT NULL GROUP BY ALL
)
SELECT phrase, category,
    (row_number() OVER (PARTITION BY phrase, category ORDER BY round(cosine, 9) DESC, review_id))::INT AS rank,
    review_id, cosine
FROM cosines QUALIFY rank <= 5
"""

NEAREST_REVIEW_IN_PRODUCT = f"""{_WEIGHTED_TERMS_CTE},
best AS (
    SELECT a.review_id, product_id, b.review_id AS other_id, sum(a.weight * b.weight) AS value
    FROM weighted AS a JOIN weighted AS b USING (product_id, term) WHERE a.review_id <> b.review_id
    GROUP BY a.review_id, product_id, b.review_id QUALIFY value >= max(value) OVER (PARTITION BY a.review_id) - 1e-9
)
SELECT review_id, product_id, min(other_id) AS neighbor_id, max(value) AS cosine FROM best GROUP BY ALL
"""

NEAREST_VECTORS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector, len(embedding) AS length FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), cosines AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable AS a JOIN usable AS b USING (length) WHERE a.vec_id <> b.vec_id
)
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY round(cosine, 9) DESC, neighbor_id))::INT AS rank,
    neighbor_id, cosine
FROM cosines QUALIFY rank <= 5
"""
