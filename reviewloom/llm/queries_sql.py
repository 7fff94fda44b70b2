"""DuckDB reference implementations of the built-in queries that can be expressed in SQL."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, item.vec_id, list_dot_product(query.vector, item.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS item ON query.vec_id <> item.vec_id WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT *, string_split(text, chr(10)) AS lines FROM documents))
), boilerplate AS (
    SELECT source, trimmed, true AS is_dropped
    FROM lines JOIN (SELECT source, count(*) AS host_pages FROM documents GROUP BY source) USING (source)
    WHERE trimmed <> '' GROUP BY source, trimmed, host_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / host_pages > 0.02
), rebuilt AS (
    SELECT doc_id, count(is_dropped) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_dropped IS NULL), '') AS content
    FROM lines LEFT JOIN boilerplate USING (source, trimmed) GROUP BY doc_id
)
SELECT doc_id, content AS text, lang, source, length(content) AS n_chars, coalesce(n_dropped, 0) AS n_lines_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
"""
