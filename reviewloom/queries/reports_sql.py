"""DuckDB SQL for the results of ``queries.reports``."""

from reviewloom.queries.extraction_sql import (
    ENTITY_MENTIONS,
    LOCATION_MENTIONS,
    TIME_MENTIONS,
)
from reviewloom.queries.language_sql import MODEL_SUMMARY
from reviewloom.queries.reviews_sql import REVIEWS_WITH_TEXT
from reviewloom.queries.vectors_sql import VOCABULARIES
from reviewloom.queries.words_sql import CONTENT_WORDS

REPEATED_WORDS = (
    f"SELECT word, count(*) AS n FROM ({CONTENT_WORDS}) GROUP BY word HAVING n >= 2"
)

CORPUS_SUMMARY = f"""
SELECT (SELECT count(*) FROM ({REVIEWS_WITH_TEXT})) AS n_reviews,
    (SELECT count(*) FROM ({VOCABULARIES}) WHERE vocab = 'bow') AS bow_terms,
    (SELECT count(*) FROM ({VOCABULARIES}) WHERE vocab = 'tfidf') AS tfidf_terms,
    (SELECT count(*) FROM ({REPEATED_WORDS})) AS vector_words,
    (SELECT count(*) FROM ({ENTITY_MENTIONS})) AS n_entities,
    (SELECT count(*) FROM ({TIME_MENTIONS})) AS n_times,
    (SELECT count(*) FROM ({LOCATION_MENTIONS})) AS n_locations,
    lm_vocab_size, entropy, perplexity
FROM ({MODEL_SUMMARY})
"""
