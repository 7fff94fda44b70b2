"""DuckDB SQL for the results of ``queries.language``."""

from reviewloom.queries.reviews_sql import (
    LATEST_FEED_VERSIONS,
    MERGED_REVIEWS,
    REVIEWS_WITH_TEXT,
)
from reviewloom.queries.words_sql import select_content_words

PERPLEXITY_COLUMNS = """
    count(*) FILTER (prob > 0) AS n_scored,
    count(*) FILTER (prob = 0) AS n_skipped,
    coalesce(-avg(log2(nullif(prob, 0))), 'infinity') AS entropy,
    pow(2, entropy) AS perplexity
"""


def select_padded_ngrams(reviews_sql: str) -> str:
    """Build SQL that returns ``(review_id, pos, ord, context, word)`` for the reviews' padded n-grams of order 1-3."""
    return f"""
WITH padded AS (
    SELECT review_id, ['<s>', '<s>'] || list(word ORDER BY pos) || ['</s>', '</s>'] AS symbols
    FROM ({select_content_words(reviews_sql)}) GROUP BY review_id HAVING count(*) >= 3
), placed AS (
    SELECT *, ['', lag(word) OVER w, lag(word, 2) OVER w || ' ' || lag(word) OVER w] AS contexts
    FROM (SELECT review_id, generate_subscripts(symbols, 1) AS i, unnest(symbols) AS word FROM padded)
    WINDOW w AS (PARTITION BY review_id ORDER BY i)
)
SELECT review_id, (i - ord)::INT AS pos, ord, context, word
FROM (SELECT *, unnest([1, 2, 3]) AS ord, unnest(contexts) AS context FROM placed) WHERE context IS NOT NULL
"""


def ngram_model(reviews_sql: str) -> str:
    """Build SQL that computes n-gram counts and conditional probabilities from the given reviews."""
    return f"""
SELECT ord, context, word, count(*) AS n, n / sum(n) OVER (PARTITION BY ord, context) AS prob
FROM ({select_padded_ngrams(reviews_sql)}) GROUP BY ord, context, word
"""


NGRAM_MODEL = ngram_model(REVIEWS_WITH_TEXT)


def select_scored_trigrams(reviews_sql: str) -> str:
    """Build SQL that returns each trigram in the given reviews with its probability under the corpus model."""
    return f"""
SELECT review_id, pos, context, word, coalesce(prob, 0) AS prob
FROM ({select_padded_ngrams(reviews_sql)}) LEFT JOIN ({NGRAM_MODEL}) USING (ord, context, word) WHERE ord = 3
"""


UNPADDED_NGRAMS = f"""
SELECT review_id, ord, ltrim(context || ' ' || word) AS ngram
FROM ({select_padded_ngrams(REVIEWS_WITH_TEXT)}) WHERE ngram NOT LIKE '%<%'
"""

TOP_NGRAMS = f"""
SELECT ord, (row_number() OVER (PARTITION BY ord ORDER BY count(*) DESC, ngram))::INT AS rank, ngram, count(*) AS n
FROM ({UNPADDED_NGRAMS}) GROUP BY ord, ngram QUALIFY rank <= [0, 15, 10][ord]
"""

MODEL_VOCABULARY = f"""
SELECT word, sum(n)::BIGINT AS n
FROM (SELECT word, n FROM ({NGRAM_MODEL}) WHERE ord = 1 UNION ALL SELECT unnest(['<s>', '</s>', '<UNK>']), 0)
GROUP BY word
"""

MODEL_SUMMARY = f"""
SELECT * EXCLUDE (n_skipped) FROM (
    SELECT count(DISTINCT review_id) AS n_sequences,
        (SELECT count(*) FROM ({MODEL_VOCABULARY})) AS lm_vocab_size,
        (SELECT count(*) FROM ({NGRAM_MODEL}) WHERE ord = 2) AS n_bigrams,
        (SELECT count(*) FROM ({NGRAM_MODEL}) WHERE ord = 3) AS n_trigrams,
        {PERPLEXITY_COLUMNS}
    FROM ({select_scored_trigrams(REVIEWS_WITH_TEXT)})
)
"""

CHANGED_NGRAMS = f"""
SELECT ord, context, word, coalesce(old.n, 0) AS n_before, coalesce(new.n, 0) AS n_after,
    coalesce(new.prob, 0) AS prob_after
FROM ({NGRAM_MODEL}) AS old FULL JOIN ({ngram_model(MERGED_REVIEWS)}) AS new USING (ord, context, word)
WHERE n_before <> n_after
"""

FEED_TRIGRAM_SCORES = select_scored_trigrams(LATEST_FEED_VERSIONS)

REVIEW_PERPLEXITY = f"""
SELECT * EXCLUDE (n_skipped)
FROM (SELECT review_id, {PERPLEXITY_COLUMNS} FROM ({select_scored_trigrams(REVIEWS_WITH_TEXT)}) GROUP BY review_id)
"""

HELD_OUT_PERPLEXITY = f"""
SELECT category, count(DISTINCT review_id) AS n_reviews, {PERPLEXITY_COLUMNS}
FROM ({FEED_TRIGRAM_SCORES}) JOIN ({LATEST_FEED_VERSIONS}) USING (review_id)
WHERE review_id NOT IN (SELECT review_id FROM product_reviews) GROUP BY category
"""

_IN_VOCABULARY_PROMPTS = f"""
SELECT * FROM prompts WHERE words IS NOT NULL AND prompt_id NOT IN (
    SELECT prompt_id FROM (SELECT prompt_id, unnest(words) AS word FROM prompts)
    ANTI JOIN ({MODEL_VOCABULARY}) USING (word)
)
"""

KNOWN_PROMPTS = f"""
SELECT prompt_id, coalesce(array_to_string(words, ' '), '') AS prompt, len(words)::INT AS n_words FROM ({_IN_VOCABULARY_PROMPTS})
"""

NEXT_WORD_SUGGESTIONS = f"""
WITH model AS MATERIALIZED ({NGRAM_MODEL}),
endings AS (SELECT prompt_id, unnest(['', words[-1], words[-2] || ' ' || words[-1]]) AS context FROM ({_IN_VOCABULARY_PROMPTS})),
longest AS (
    SELECT prompt_id, arg_max(context, length(context)) AS context
    FROM endings SEMI JOIN model USING (context) GROUP BY ALL
), best AS (
    SELECT *, (row_number() OVER (PARTITION BY context ORDER BY n DESC, word))::INT AS rank
    FROM model WHERE word NOT IN ('<s>', '</s>') QUALIFY rank <= 3
)
SELECT prompt_id, rank, context, word, prob FROM longest JOIN best USING (context)
"""
