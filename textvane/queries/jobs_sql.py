"""DuckDB SQL equivalents of the queries in :mod:`textvane.queries.jobs` that need no training."""

from textvane.queries.corpus_sql import LOAD_CORPUS
from textvane.queries.terms_sql import TEST, term_counts

PREDICT_SAVED_STACK = f"""
WITH blocks AS (
    SELECT line_no, model_name,
        CASE model_name WHEN 'nbsvm_both' THEN sum(factor * weight)
        ELSE sum((1 + ln(tf)) * factor * weight) / nullif(sqrt(sum(((1 + ln(tf)) * factor) ** 2)), 0) END AS part
    FROM {term_counts(TEST, 3, 6)} JOIN stack_weights USING (block, term) GROUP BY line_no, model_name, block),
intercepts AS (SELECT model_name, weight AS intercept FROM stack_weights WHERE block = 'bias'),
bases AS (
    SELECT line_no, id, model_name, say,
        1 / (1 + exp(-least(greatest(coalesce(sum(part), 0) + intercept, -50), 50))) AS p
    FROM (SELECT line_no, id FROM ({LOAD_CORPUS}) WHERE {TEST})
    CROSS JOIN (SELECT term AS model_name, weight AS say FROM stack_weights WHERE block = 'base')
    JOIN intercepts USING (model_name) LEFT JOIN blocks USING (line_no, model_name)
    GROUP BY line_no, id, model_name, say, intercept)
SELECT line_no, id,
    max(p) FILTER (model_name = 'tfidf_both_c2') AS p_c2, max(p) FILTER (model_name = 'tfidf_both_c8') AS p_c8,
    max(p) FILTER (model_name = 'tfidf_word13') AS p_word13, max(p) FILTER (model_name = 'tfidf_char36') AS p_char36,
    max(p) FILTER (model_name = 'nbsvm_both') AS p_nbsvm,
    1 / (1 + exp(-sum(say * p) - (SELECT intercept FROM intercepts WHERE model_name = 'meta'))) AS sentiment
FROM bases GROUP BY line_no, id
"""
