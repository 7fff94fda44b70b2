"""DuckDB reference SQL for ``queries.exports``."""

from reviewloom.functions.tsv import MISSING_MARKERS
from reviewloom.queries.reviews_sql import NUMBER_PATTERN

# Shared CTEs that define ``headers``, the non-header ``records`` and their ``accepted`` subset.
PARSED_RECORDS = rf"""
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(raw_line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
        lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS written
    FROM export_lines
), headers AS (
    SELECT file_id, line_no AS header_line, written AS names,
        list_position([regexp_matches(lower(n), 'review|body|text|comment|description') FOR n IN written], true)
            AS text_no,
        list_position([regexp_matches(lower(n), 'rating|stars|score|overall') FOR n IN written], true) AS rating_no
    FROM split WHERE raw_line <> '' QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1
), records AS (
    SELECT *, raw_line <> '' AND len(written) <= len(names) AS is_accepted,
        [CASE WHEN written[i] NOT IN {MISSING_MARKERS} THEN written[i] END FOR i IN range(1, len(names) + 1)] AS fields
    FROM split JOIN headers USING (file_id) WHERE line_no <> header_line
), accepted AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no FROM records WHERE is_accepted
)
"""

COLUMN_ROLES = f"""{PARSED_RECORDS}
SELECT file_id, names[coalesce(text_no, 1)] AS text_column, text_no IS NULL AS text_fallback,
    names[rating_no] AS rating_column
FROM headers
"""

EXPORT_SCHEMAS = f"""{PARSED_RECORDS}, cells AS (
    SELECT file_id, i, headers.names[i] AS column_name, row_no, trim(fields[i], ' ') AS value
    FROM (SELECT *, generate_subscripts(names, 1) AS i FROM headers) AS headers LEFT JOIN accepted USING (file_id)
)
SELECT file_id, (i - 1)::INT AS column_no, column_name,
    CASE WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
         WHEN bool_and(regexp_full_match(value, '{NUMBER_PATTERN}')) THEN 'double'
         WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS dtype,
    count(row_no) AS n_rows, count(value) AS n_non_null
FROM cells GROUP BY file_id, i, column_name
"""

EXPORT_AUDIT = f"""{PARSED_RECORDS}
SELECT file_id,
    count(line_no) AS n_records,
    count(*) FILTER (raw_line = '') AS n_empty,
    count(*) FILTER (len(written) > len(headers.names)) AS n_too_long,
    count(*) FILTER (is_accepted) AS n_accepted,
    count(*) FILTER (is_accepted AND len(written) < len(headers.names)) AS n_padded,
    count(*) FILTER (is_accepted AND fields[coalesce(headers.text_no, 1)] IS NULL) AS n_without_text
FROM headers LEFT JOIN records USING (file_id) GROUP BY file_id
"""

EXPORT_ACCOUNTS = f"""
SELECT file_id, column_names, dtypes, text_column, rating_column, n_accepted AS n_rows, n_too_long AS n_skipped,
    n_accepted - n_without_text AS n_reviews, coalesce(first_rows, []) AS preview
FROM ({EXPORT_AUDIT}) JOIN ({COLUMN_ROLES}) USING (file_id)
JOIN (
    SELECT file_id, list(column_name ORDER BY column_no) AS column_names, list(dtype ORDER BY column_no) AS dtypes
    FROM ({EXPORT_SCHEMAS}) GROUP BY file_id
) USING (file_id)
LEFT JOIN (
    {PARSED_RECORDS}
    SELECT file_id, list(fields ORDER BY row_no) AS first_rows FROM accepted WHERE row_no < 3 GROUP BY ALL
) USING (file_id)
"""
