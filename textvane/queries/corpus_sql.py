"""DuckDB SQL equivalents of the queries in :mod:`textvane.queries.corpus`."""


def unquote_sql(value: str) -> str:
    """Build a SQL expression that strips one pair of enclosing double quotes from ``value``."""
    return f"""CASE WHEN {value} LIKE '"%"' THEN {value}[2:length({value}) - 1] ELSE {value} END"""


def file_lines_sql(table: str) -> str:
    """Build a subquery that numbers the raw lines within each file and adds the file's header to each row."""
    return rf"""(
    SELECT file_name, line, row_number() OVER file AS file_line, first(line) OVER file AS header
    FROM (SELECT *, regexp_replace(raw_line, '\r$', '') AS line FROM {table})
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no))"""


CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

VALIDATED_REVIEW_LINES = f"""(
SELECT *, string_split(header, chr(9)) AS names, string_split(line, chr(9)) AS fields,
    list_contains(names, 'review')
        AND (NOT starts_with(file_name, 'labeled_') OR list_contains(names, 'sentiment'))
        AND (NOT starts_with(file_name, 'test_') OR list_contains(names, 'id')) AS header_ok,
    header_ok AND file_line > 1 AND line != '' AND len(fields) <= len(names) AS accepted
FROM {file_lines_sql("review_file_lines")})"""

VALIDATED_SCORE_LINES = rf"""(
SELECT *, regexp_extract(line, '^{CSV_FIELD}', 1) AS id_field,
    regexp_extract(line, '^{CSV_FIELD},{CSV_FIELD}', 2) AS score_field,
    trim({unquote_sql("score_field")}, ' ') AS score,
    regexp_full_match(header, '(id|"id"),(sentiment|"sentiment")(,{CSV_FIELD})*') AS header_ok,
    header_ok AND file_line > 1 AND line != '' AND regexp_full_match(line, '{CSV_FIELD}(,{CSV_FIELD})*')
        AND regexp_full_match(score, '|[nN][aA][nN]|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS accepted
FROM {file_lines_sql("score_file_lines")})"""

LOAD_CORPUS = f"""
SELECT corpus, line_no, {unquote_sql("id")} AS id, sentiment, coalesce({unquote_sql("review")}, '') AS review
FROM (
    SELECT 'labeled' AS corpus, line_no, id, sentiment, review FROM labeled_reviews
    UNION ALL SELECT 'test', line_no, id, NULL, review FROM test_reviews
    UNION ALL SELECT 'unlabeled', line_no, id, NULL, review FROM unlabeled_reviews)
"""

VALIDATE_CORPUS = f"""
WITH reviews AS (SELECT *, count(*) OVER (PARTITION BY corpus, id) AS id_rows FROM ({LOAD_CORPUS}))
SELECT corpus, count(line_no) AS n_rows,
    count(*) FILTER (sentiment = 1) AS n_positive,
    count(*) FILTER (sentiment = 0) AS n_negative,
    count(line_no) FILTER (corpus = 'labeled' AND coalesce(sentiment, -1) NOT IN (0, 1)) AS n_bad_labels,
    count(line_no) FILTER (coalesce(id, '') = '') AS n_missing_ids,
    count(DISTINCT id) FILTER (id != '' AND id_rows > 1) AS n_repeated_ids,
    coalesce(max(id_rows) FILTER (id != ''), 0) AS max_id_rows,
    count(*) FILTER (review = '') AS n_empty_reviews
FROM (VALUES ('labeled'), ('test'), ('unlabeled')) AS corpora(corpus) LEFT JOIN reviews USING (corpus)
GROUP BY corpus
"""

HEAD_ROWS = """
(SELECT 'labeled' AS corpus, line_no, id, review FROM labeled_reviews ORDER BY line_no LIMIT 500)
UNION ALL (SELECT 'test', line_no, id, review FROM test_reviews ORDER BY line_no LIMIT 50)
UNION ALL (SELECT 'unlabeled', line_no, id, review FROM unlabeled_reviews)
"""

AUDIT_INPUT_FILES = f"""
SELECT folder, file_name, header_ok, count(*) - 1 AS n_lines,
    count(*) FILTER (file_line > 1 AND line = '') AS n_blank,
    count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (file_line > 1 AND line != '' AND NOT accepted) AS n_rejected
FROM (
    SELECT 'reviews' AS folder, file_name, file_line, line, header_ok, accepted FROM {VALIDATED_REVIEW_LINES}
    UNION ALL SELECT 'scores', file_name, file_line, line, header_ok, accepted FROM {VALIDATED_SCORE_LINES})
GROUP BY folder, file_name, header_ok
"""
