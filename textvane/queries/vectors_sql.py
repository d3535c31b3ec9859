"""DuckDB SQL equivalents of the queries in :mod:`textvane.queries.vectors`."""

from textvane.queries.text_sql import LABELED_AND_TEST_WORDS

_MEANS = f"""(
WITH reviews AS MATERIALIZED {LABELED_AND_TEST_WORDS},
counts AS (SELECT *, count(*) AS tf FROM (SELECT corpus, line_no, unnest(words) AS word FROM reviews) GROUP BY ALL),
cells AS (SELECT word, generate_subscripts(embedding, 1) AS dim, unnest(embedding)::DOUBLE AS value FROM word_vectors),
means AS (
    SELECT corpus, line_no, dim, sum(tf)::BIGINT AS n_known, sum(tf * value) / sum(tf) AS value
    FROM counts JOIN cells USING (word) GROUP BY corpus, line_no, dim)
SELECT corpus, line_no, sentiment, dim, coalesce(n_known, 0) AS n_known, coalesce(value, 0) AS value
FROM (SELECT corpus, line_no, sentiment, unnest(range(1, 201)) AS dim FROM reviews)
LEFT JOIN means USING (corpus, line_no, dim))"""

MEAN_POOL = f"SELECT corpus, line_no, n_known, list(value ORDER BY dim) AS features FROM {_MEANS} GROUP BY ALL"

STANDARDIZE_FEATURES = f"""
WITH cells AS MATERIALIZED (FROM {_MEANS} WHERE corpus = 'test' OR sentiment IN (0, 1)),
scales AS (
    SELECT dim, avg(value) AS mean, CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS deviation
    FROM cells WHERE corpus = 'labeled' GROUP BY dim)
SELECT corpus, line_no, list((value - mean) / deviation ORDER BY dim) AS features
FROM cells JOIN scales USING (dim) GROUP BY corpus, line_no
"""

RELOADED_VECTOR_FEATURES = STANDARDIZE_FEATURES
