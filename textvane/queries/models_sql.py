"""DuckDB SQL equivalents of the queries in :mod:`textvane.queries.models` that need no training."""

from textvane.queries.terms_sql import TEST, term_counts

SCORE_SAVED_LINEAR = f"""
WITH blocks AS (
    SELECT line_no, model_name, count(*) AS n_known,
        CASE model_name WHEN 'nb' THEN sum(factor * weight)
        ELSE sum((1 + ln(tf)) * factor * weight) / nullif(sqrt(sum(((1 + ln(tf)) * factor) ** 2)), 0) END AS part
    FROM {term_counts(TEST)} JOIN linear_weights USING (block, term) GROUP BY line_no, model_name, block),
intercepts AS (SELECT model_name, sum(weight) AS intercept FROM linear_weights WHERE block = 'bias' GROUP BY model_name)
SELECT line_no, model_name, coalesce(sum(n_known), 0)::BIGINT AS n_known,
    1 / (1 + exp(-least(greatest(coalesce(sum(part), 0) + coalesce(max(intercept), 0), -50), 50))) AS p
FROM (SELECT line_no, unnest(['tfidf', 'nb']) AS model_name FROM test_reviews)
LEFT JOIN blocks USING (line_no, model_name) LEFT JOIN intercepts USING (model_name)
GROUP BY line_no, model_name
"""
