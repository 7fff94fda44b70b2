"""DuckDB SQL for the results of ``queries.meanings``."""

from reviewloom.queries.reviews_sql import LABELLED_REVIEWS
from reviewloom.queries.words_sql import CONTENT_WORDS, LEMMAS


def select_all_senses(words_sql: str) -> str:
    """Build SQL that returns all senses of the given distinct words, with each sense's per-word rank as ``place``."""
    return f"""
WITH classes(class_order, pos, rules) AS (VALUES
    (1, 'n', ['s/', 'ses/s', 'ves/f', 'xes/x', 'zes/z', 'ches/ch', 'shes/sh', 'men/man', 'ies/y']),
    (2, 'v', ['s/', 'ies/y', 'es/e', 'es/', 'ed/e', 'ed/', 'ing/e', 'ing/']),
    (3, 'a', ['er/', 'est/', 'er/e', 'est/e']),
    (4, 'r', [])
), rewrites AS (
    SELECT pos, form_order, split_part(rule, '/', 1) AS old, split_part(rule, '/', 2) AS new
    FROM (SELECT pos, generate_subscripts(rules, 1) AS form_order, unnest(rules) AS rule FROM classes)
), looked_up AS MATERIALIZED ({words_sql}),
forms AS (
    SELECT word, unnest(['n', 'v', 'a', 'r']) AS pos, word AS lemma, 0 AS form_order FROM looked_up
    UNION ALL SELECT word, pos, lemma, 1 FROM looked_up JOIN lemma_exceptions ON form = word
    UNION ALL SELECT word, pos, left(word, -length(old)) || new, form_order
    FROM looked_up JOIN rewrites ON ends_with(word, old)
    WHERE NOT EXISTS (SELECT 1 FROM lemma_exceptions AS e WHERE e.form = word AND e.pos = rewrites.pos)
)
SELECT word, pos, synset_id, synset_name, definition, examples,
    row_number() OVER (PARTITION BY word ORDER BY class_order, form_order, lemma, sense_rank, synset_id) AS place
FROM forms JOIN classes USING (pos) JOIN senses USING (lemma, pos) JOIN synsets USING (synset_id)
"""


def all_synonyms(words_sql: str) -> str:
    """Build SQL that returns ``(word, synonym)`` pairs for the given distinct words."""
    return f"SELECT DISTINCT word, lemma AS synonym FROM ({select_all_senses(words_sql)}) JOIN senses USING (synset_id)"


_VOCABULARY = f"SELECT DISTINCT word FROM ({CONTENT_WORDS})"

FIRST_SENSES = f"""
SELECT word, pos, synset_id, synset_name, definition, coalesce(examples, [])[1:2] AS examples
FROM ({select_all_senses(_VOCABULARY)}) WHERE place = 1
"""

WORD_HYPERNYMS = f"""
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY hypernym_id))::INT AS rank, hypernym_id,
    synsets.synset_name AS hypernym_name
FROM ({FIRST_SENSES}) JOIN (SELECT DISTINCT * FROM hypernyms) USING (synset_id)
JOIN synsets ON synsets.synset_id = hypernym_id QUALIFY rank <= 3
"""

WORD_SYNONYMS = f"""
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY synonym))::INT AS rank, synonym
FROM ({all_synonyms(_VOCABULARY)}) QUALIFY rank <= 6
"""

HYPERNYM_CLOSURE = """
WITH RECURSIVE reached(synset_id, ancestor_id, distance) USING KEY (synset_id, ancestor_id) AS (
    SELECT DISTINCT synset_id, hypernym_id, 1 FROM hypernyms
    UNION ALL
    SELECT DISTINCT path.synset_id, link.hypernym_id, path.distance + 1
    FROM reached AS path JOIN hypernyms AS link ON link.synset_id = path.ancestor_id
    ANTI JOIN recurring.reached AS seen ON seen.synset_id = path.synset_id AND seen.ancestor_id = link.hypernym_id
)
SELECT * FROM reached WHERE synset_id <> ancestor_id
"""

CONCEPT_ROLLUP = f"""
WITH nouns AS MATERIALIZED (SELECT word, synset_id FROM ({FIRST_SENSES}) WHERE pos = 'n'),
concepts AS (SELECT * FROM nouns UNION SELECT word, ancestor_id FROM nouns JOIN ({HYPERNYM_CLOSURE}) USING (synset_id))
SELECT synset_id, synset_name, count(*) AS n_mentions, count(DISTINCT word) AS n_words,
    count(DISTINCT review_id) AS n_reviews
FROM ({CONTENT_WORDS}) JOIN concepts USING (word) JOIN synsets USING (synset_id) GROUP BY ALL
"""

_TOPICS = "SELECT unnest(['quality', 'product', 'excellent', 'broken']) AS word"

TOPIC_MENTIONS = f"""
WITH names(topic, name) AS (SELECT * FROM ({all_synonyms(_TOPICS)}) UNION SELECT word, word FROM ({_TOPICS})),
raised AS (
    SELECT review_id, topic, bool_or(name = topic) AS direct
    FROM (SELECT review_id, unnest([word, lemma]) AS name FROM ({LEMMAS})) JOIN names USING (name) GROUP BY ALL
)
SELECT topic, sentiment, count(*) AS n_reviews, count(*) FILTER (direct) AS n_direct, count(direct) AS n_any
FROM (SELECT *, unnest((SELECT list(word) FROM ({_TOPICS}))) AS topic FROM ({LABELLED_REVIEWS}))
LEFT JOIN raised USING (review_id, topic) GROUP BY topic, sentiment
"""
