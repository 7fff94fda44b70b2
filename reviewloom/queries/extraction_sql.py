"""DuckDB SQL for the results of ``queries.extraction``."""

from reviewloom.functions.mentions import LOCATIONS, MONTH_NAMES
from reviewloom.queries.grammar_sql import KNOWN_NAMES, SENTENCE_TOKENS
from reviewloom.queries.reviews_sql import (
    LABELLED_REVIEWS,
    RATING_SUMMARY_COLUMNS,
    REVIEWS_WITH_TEXT,
)
from reviewloom.queries.words_sql import WHITE_SPACE

# DuckDB regexes do not support lookarounds, so word boundaries are first marked with these two control characters.
_OPEN, _CLOSE = r"\x01", r"\x02"
_WORD_SEPARATOR = f"{_CLOSE}[{WHITE_SPACE}]{_OPEN}"
_MONTH = f"(?:{'|'.join(MONTH_NAMES)})"
_NUMBER = "([0-9]+([.,][0-9]+)*|one|two|three|four|five|six|seven|eight|nine|ten)"

TIME_PATTERN = (
    rf"\p{{Nd}}{{1,2}}{_WORD_SEPARATOR}(?:day|week|month|hour)s?|\p{{Nd}}{{4}}"
    rf"|{_MONTH}{_WORD_SEPARATOR}\p{{Nd}}{{1,2}}(?:{_CLOSE},[{WHITE_SPACE}]{_OPEN}\p{{Nd}}{{4}})?"
)
LOCATION_PATTERN = "|".join(LOCATIONS).replace(" ", f"{_CLOSE}[{WHITE_SPACE}]+{_OPEN}")


def select_mentions(reviews_sql: str, pattern: str) -> str:
    """Build SQL that returns ``(review_id, idx, mention)`` for each whole-word match of ``pattern`` in the reviews."""
    return rf"""
SELECT review_id, (generate_subscripts(found, 1) - 1)::INT AS idx,
    regexp_replace(unnest(found), '[{_OPEN}{_CLOSE}]', '', 'g') AS mention
FROM (
    SELECT review_id, regexp_extract_all(
        regexp_replace(review_text, '[\pL\pN_]+', chr(1) || '\0' || chr(2), 'g'), '(?i){_OPEN}(?:{pattern}){_CLOSE}'
    ) AS found
    FROM ({reviews_sql})
)
"""


TIME_MENTIONS = select_mentions(REVIEWS_WITH_TEXT, TIME_PATTERN)
LOCATION_MENTIONS = select_mentions(REVIEWS_WITH_TEXT, LOCATION_PATTERN)

TOP_LOCATIONS = f"""
SELECT (row_number() OVER (ORDER BY n DESC, location))::INT AS rank, *
FROM (SELECT upper(mention) AS location, count(*) AS n FROM ({LOCATION_MENTIONS}) GROUP BY ALL) QUALIFY rank <= 10
"""

DURATIONS_BY_SENTIMENT = f"""
SELECT category, sentiment, count(*) AS n_mentions, avg(hours) AS mean_hours, median(hours) AS median_hours FROM (
    SELECT review_id, regexp_extract(mention, '[0-9]+')::DOUBLE
        * MAP {{'h': 1, 'd': 24, 'w': 168, 'm': 720}}[regexp_extract(lower(mention), '[a-z]')] AS hours
    FROM ({TIME_MENTIONS}) WHERE regexp_matches(mention, '^[0-9]+[{WHITE_SPACE}]')
) JOIN ({LABELLED_REVIEWS}) USING (review_id) GROUP BY ALL
"""

ENTITY_MENTIONS = rf"""
WITH names AS MATERIALIZED (SELECT name, entity_label AS label FROM ({KNOWN_NAMES})),
tokens AS MATERIALIZED ({SENTENCE_TOKENS}),
reaches AS (
    SELECT review_id, sent_id, pos AS start_pos,
        (pos + unnest(range((SELECT greatest(4, max(len(string_split(name, ' ')))) FROM names))))::INT AS end_pos
    FROM tokens
), spans AS (
    SELECT *, string_agg(token, ' ') OVER (PARTITION BY review_id, sent_id, start_pos ORDER BY end_pos) AS mention
    FROM reaches JOIN (SELECT * RENAME (pos AS end_pos) FROM tokens) USING (review_id, sent_id, end_pos)
), labelled AS (
    SELECT review_id, sent_id, start_pos, end_pos, mention, least(names.label, CASE
        WHEN lower(mention) SIMILAR TO '{_NUMBER}' THEN 'CARDINAL'
        WHEN lower(mention) SIMILAR TO '\$ {_NUMBER}|{_NUMBER} dollars?' THEN 'MONEY'
        WHEN lower(mention) SIMILAR TO '{_NUMBER} (hour|day|week|month|year)s?' THEN 'DATE'
        WHEN lower(mention) SIMILAR TO '{_MONTH} [0-9]{{1,2}}( , [0-9]{{4}})?' THEN 'DATE'
    END) AS label
    FROM spans LEFT JOIN names ON name = lower(mention)
), candidates AS (
    SELECT review_id, sent_id,
        list([struct_pack(start_pos, end_pos, label, mention)] ORDER BY end_pos - start_pos DESC, start_pos) AS queue
    FROM labelled WHERE label IS NOT NULL GROUP BY ALL
), accepted AS (
    SELECT review_id, sent_id, unnest(list_reduce(queue, lambda kept, next: CASE
        WHEN list_bool_or([k.start_pos <= next[1].end_pos AND next[1].start_pos <= k.end_pos FOR k IN kept]) THEN kept
        ELSE kept || next END), recursive := true)
    FROM candidates
)
SELECT * FROM accepted WHERE label IN ('PERSON', 'ORG', 'GPE', 'PRODUCT', 'DATE', 'MONEY', 'CARDINAL')
"""

ENTITY_COUNTS = f"SELECT label, count(*) AS n FROM ({ENTITY_MENTIONS}) GROUP BY label"

TOP_ENTITIES = f"""
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY n DESC, name))::INT AS rank, name AS mention, n
FROM (SELECT label, lower(mention) AS name, count(*) AS n FROM ({ENTITY_MENTIONS}) GROUP BY ALL) QUALIFY rank <= 5
"""

ENTITY_SENTIMENT = f"""
SELECT label, mention, {RATING_SUMMARY_COLUMNS}
FROM (SELECT DISTINCT review_id, label, lower(mention) AS mention FROM ({ENTITY_MENTIONS}))
JOIN ({LABELLED_REVIEWS}) USING (review_id) WHERE label IN ('ORG', 'PRODUCT', 'GPE') GROUP BY ALL
"""

MENTIONS_BY_REVIEW = f"""
SELECT review_id, coalesce(e.found, []) AS entities, coalesce(e.labels, []) AS entity_labels,
    coalesce(t.found, []) AS times, coalesce(l.found, []) AS locations
FROM ({REVIEWS_WITH_TEXT})
LEFT JOIN (
    SELECT review_id, list(mention ORDER BY sent_id, start_pos) AS found,
        list(label ORDER BY sent_id, start_pos) AS labels
    FROM ({ENTITY_MENTIONS}) GROUP BY ALL
) AS e USING (review_id)
LEFT JOIN (
    SELECT review_id, list(mention ORDER BY idx) AS found FROM ({TIME_MENTIONS}) GROUP BY ALL
) AS t USING (review_id)
LEFT JOIN (
    SELECT review_id, list(mention ORDER BY idx) AS found FROM ({LOCATION_MENTIONS}) GROUP BY ALL
) AS l USING (review_id)
"""
