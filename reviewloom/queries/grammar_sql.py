"""DuckDB SQL for the results of ``queries.grammar``."""

from reviewloom.queries.meanings_sql import FIRST_SENSES
from reviewloom.queries.reviews_sql import LABELLED_REVIEWS, REVIEWS_WITH_TEXT
from reviewloom.queries.words_sql import CONTENT_WORDS, SENTENCES, TOKENS, WHITE_SPACE

_WORD_CHAR = r"[\pL\pM\pN]"
CASED_TOKEN_PATTERN = rf"{_WORD_CHAR}+(?:[.''’-]{_WORD_CHAR}+|,[0-9]{_WORD_CHAR}*)*|\.{{2,}}|[^{WHITE_SPACE}]"

SENTENCE_TOKENS = f"""
SELECT review_id, sent_id, (generate_subscripts(found, 1) - 1)::INT AS pos, unnest(found) AS token
FROM (SELECT *, regexp_extract_all(sentence, '{CASED_TOKEN_PATTERN}') AS found FROM ({SENTENCES}))
"""

KNOWN_NAMES = f"""
SELECT lower(array_to_string(regexp_extract_all(phrase, '{CASED_TOKEN_PATTERN}'), ' ')) AS name, min(label) AS label,
    min(label) FILTER (label <> '') AS entity_label
FROM gazetteer WHERE name <> '' AND label IS NOT NULL GROUP BY name
"""


def select_tagged_tokens(tokens_sql: str) -> str:
    """Build SQL that adds a part-of-speech tag to each ``(review_id, sent_id, pos, token)`` row."""
    return rf"""
WITH entries AS (
    SELECT word, list(tag ORDER BY n DESC, tag) AS tags
    FROM (SELECT word, tag, sum(n) AS n FROM tag_lexicon GROUP BY ALL) GROUP BY word
), first_guess AS (
    SELECT t.*, coalesce(written.tags, lowered.tags) AS options, CASE
        WHEN options IS NOT NULL THEN options[1]
        WHEN regexp_matches(token, '^[0-9]') THEN 'CD'
        WHEN NOT regexp_matches(token, '\pL') THEN 'SYM'
        WHEN regexp_matches(token, '^\p{{Lu}}') THEN 'NNP'
        WHEN token LIKE '%ly' THEN 'RB' WHEN token LIKE '%ing' THEN 'VBG'
        WHEN token LIKE '%ed' THEN 'VBD' WHEN token LIKE '%s' THEN 'NNS' ELSE 'NN' END AS guess
    FROM ({tokens_sql}) AS t
    LEFT JOIN entries AS written ON written.word = token LEFT JOIN entries AS lowered ON lowered.word = lower(token)
)
SELECT review_id, sent_id, pos, token, CASE
    WHEN lag(guess) OVER w IN ('TO', 'MD') AND list_contains(options, 'VB') THEN 'VB'
    WHEN lag(guess) OVER w IN ('DT', 'PRP$') AND guess LIKE 'VB%' AND list_contains(options, 'NN') THEN 'NN'
    ELSE guess END AS tag
FROM first_guess WINDOW w AS (PARTITION BY review_id, sent_id ORDER BY pos)
"""


TAGGED_TOKENS = select_tagged_tokens(SENTENCE_TOKENS)

TAG_DISTRIBUTION = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, tag))::INT AS rank, tag, count(*) AS n
FROM ({select_tagged_tokens(f"SELECT *, 0 AS sent_id FROM ({TOKENS})")}) GROUP BY tag QUALIFY rank <= 12
"""

NAME_CHUNKS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (tag NOT IN ('NNP', 'NNPS')) OVER (PARTITION BY review_id, sent_id ORDER BY pos) AS run
    FROM ({TAGGED_TOKENS})
), chunks AS (
    SELECT review_id, sent_id, min(pos) AS start_pos, max(pos) AS end_pos, string_agg(token, ' ' ORDER BY pos) AS phrase
    FROM numbered WHERE tag IN ('NNP', 'NNPS') GROUP BY review_id, sent_id, run
)
SELECT chunks.*, label FROM chunks LEFT JOIN ({KNOWN_NAMES}) ON name = lower(phrase)
"""

# Encode each sentence as one tag letter per token, so each rule is a regex matched forward or backward from a token.
_TAGGED_ARCS = f"""
WITH lettered AS MATERIALIZED (
    SELECT *, coalesce(
        MAP {{'NN': 'N', 'VB': 'V', 'JJ': 'J', 'RB': 'R'}}[tag[1:2]],
        MAP {{'DT': 'D', 'PRP': 'P', 'PRP$': 'S', 'CD': 'C', 'MD': 'M'}}[tag], 'x') AS letter
    FROM ({TAGGED_TOKENS})
), spelled AS (SELECT review_id, sent_id, string_agg(letter, '' ORDER BY pos) AS letters FROM lettered GROUP BY ALL),
seen AS (
    SELECT *, letters[pos + 1:] AS onward, reverse(letters[:pos + 1]) AS back
    FROM lettered JOIN spelled USING (review_id, sent_id)
), tried AS (
    SELECT *, list_filter([
        ('compound', 1, regexp_extract(onward, '^NN+')),
        ('det', 1, regexp_extract(onward, '^D[JR]*N+')),
        ('amod', 1, regexp_extract(onward, '^J[JR]*N+')),
        ('advmod', 1, regexp_extract(onward, '^R[JRV]')),
        ('advmod', -1, regexp_extract(back, '^RV')),
        ('acomp', -1, regexp_extract(back, '^JR*V')),
        ('nsubj', 1, regexp_extract(onward, '^[NP][RM]*V')),
        ('dobj', -1, regexp_extract(back, '^(?:N+|P)[DSCJR]*V'))
    ], lambda rule: rule[3] <> '')[1] AS arc
    FROM seen
), linked AS (
    SELECT review_id, sent_id, pos, token, tag, arc[1] AS dep, (pos + arc[2] * (length(arc[3]) - 1))::INT AS head_pos
    FROM tried
)
SELECT linked.*, head_token FROM linked
JOIN (SELECT review_id, sent_id, pos AS head_pos, token AS head_token FROM lettered)
USING (review_id, sent_id, head_pos)
"""

DEPENDENCY_ARCS = f"SELECT * EXCLUDE (tag) FROM ({_TAGGED_ARCS})"

OPINION_PAIRS = f"""
WITH arcs AS MATERIALIZED ({_TAGGED_ARCS}),
pairs AS (
    SELECT review_id, lower(head_token) AS feature, lower(token) AS opinion FROM arcs WHERE dep = 'amod'
    UNION ALL SELECT review_id, lower(subject.token), lower(said.token)
    FROM arcs AS subject JOIN arcs AS said USING (review_id, sent_id, head_pos)
    WHERE subject.dep = 'nsubj' AND subject.tag <> 'PRP' AND said.dep = 'acomp'
)
SELECT category, feature, opinion, count(*) AS n,
    count(*) FILTER (sentiment = 'Positive') AS n_positive, count(*) FILTER (sentiment = 'Negative') AS n_negative
FROM pairs JOIN ({LABELLED_REVIEWS}) USING (review_id) GROUP BY ALL
"""

# Enumerate every sentence the grammar can generate, along with its parse tree.
GRAMMAR_PARSES = f"""
WITH leaves AS (
    SELECT tag, '(' || tag || ' ' || unnest(string_split(words, ' ')) || ')' AS t FROM (VALUES
        ('DT', 'the a this'), ('NN', 'product quality price item delivery'), ('JJ', 'great bad excellent poor fast'),
        ('RB', 'very really'), ('VBZ', 'is has'), ('VBD', 'received bought'), ('PRP', 'i it')) AS v(tag, words)
), np AS (
    SELECT '(NP ' || t || ')' AS t FROM (
        SELECT t FROM leaves WHERE tag = 'PRP'
        UNION ALL SELECT d.t || ' ' || n.t FROM leaves AS d JOIN leaves AS n ON (d.tag, n.tag) = ('DT', 'NN')
        UNION ALL SELECT d.t || ' ' || j.t || ' ' || n.t
        FROM leaves AS d JOIN leaves AS j ON (d.tag, j.tag) = ('DT', 'JJ') JOIN leaves AS n ON n.tag = 'NN')
), adjp AS (
    SELECT '(ADJP ' || t || ')' AS t FROM (
        SELECT t FROM leaves WHERE tag = 'JJ'
        UNION ALL SELECT r.t || ' ' || j.t FROM leaves AS r JOIN leaves AS j ON (r.tag, j.tag) = ('RB', 'JJ'))
), vp AS (
    SELECT '(VP ' || v.t || ' ' || np.t || ')' AS t FROM leaves AS v JOIN np ON v.tag IN ('VBZ', 'VBD')
    UNION ALL SELECT '(VP ' || v.t || ' ' || adjp.t || ')' FROM leaves AS v JOIN adjp ON v.tag = 'VBZ'
), derivable AS (
    SELECT tree, regexp_extract_all(tree, '[a-z]+') AS words
    FROM (SELECT '(S ' || t || ' ' || unnest((SELECT list(t) FROM vp)) || ')' AS tree FROM np)
)
SELECT review_id, sent_id, tree IS NOT NULL AS accepted, tree
FROM ({SENTENCES}) LEFT JOIN derivable ON words = regexp_extract_all(rtrim(lower(sentence), '.!?'), '[^{WHITE_SPACE}]+')
"""

WORD_LIST_GAPS = f"""
WITH words AS MATERIALIZED ({CONTENT_WORDS}),
gaps(word_list, entry) AS (
    SELECT 'senses', word FROM words ANTI JOIN ({FIRST_SENSES}) USING (word)
    UNION ALL SELECT 'tag_lexicon', word FROM words ANTI JOIN tag_lexicon USING (word)
    UNION ALL SELECT 'gazetteer', lower(phrase) FROM ({NAME_CHUNKS}) WHERE label IS NULL
)
SELECT word_list, (row_number() OVER (PARTITION BY word_list ORDER BY count(*) DESC, entry))::INT AS rank, entry,
    count(*) AS n
FROM gaps GROUP BY word_list, entry QUALIFY rank <= 50
"""

_COUNTED_ANNOTATIONS = {
    "n_sentences": SENTENCES,
    "n_tokens": SENTENCE_TOKENS,
    "n_chunks": NAME_CHUNKS,
    "n_arcs": DEPENDENCY_ARCS,
    "n_accepted": f"SELECT * FROM ({GRAMMAR_PARSES}) WHERE accepted",
    "n_defined": f"SELECT * FROM ({CONTENT_WORDS}) SEMI JOIN ({FIRST_SENSES}) USING (word)",
}

ANNOTATION_COUNTS = "SELECT review_id, {columns} FROM ({reviews}) {joins}".format(
    columns=", ".join(
        f"coalesce({name}, 0) AS {name}" for name in _COUNTED_ANNOTATIONS
    ),
    reviews=REVIEWS_WITH_TEXT,
    joins=" ".join(
        f"LEFT JOIN (SELECT review_id, count(*) AS {name} FROM ({subquery}) GROUP BY ALL) USING (review_id)"
        for name, subquery in _COUNTED_ANNOTATIONS.items()
    ),
)
