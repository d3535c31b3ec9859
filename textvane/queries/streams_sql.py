"""DuckDB SQL that reproduces the final results of :mod:`textvane.queries.streams`."""

from textvane.queries.corpus_sql import unquote_sql
from textvane.queries.models_sql import SCORE_SAVED_LINEAR
from textvane.queries.neural_sql import SCORED_CALLS
from textvane.queries.terms_sql import EXAMPLES, term_counts
from textvane.queries.text_sql import review_words_sql

STREAM_SCORE_REVIEWS = f"""
SELECT line_no, {unquote_sql("id")} AS id, p_tfidf, p_nb, 0.5 * p_tfidf + 0.5 * p_nb AS sentiment
FROM test_reviews JOIN (
    SELECT line_no, max(p) FILTER (model_name = 'tfidf') AS p_tfidf, max(p) FILTER (model_name = 'nb') AS p_nb
    FROM ({SCORE_SAVED_LINEAR}) GROUP BY line_no) USING (line_no)
"""

STREAM_NB_RATIOS = f"""
SELECT term, count(*) FILTER (sentiment = 1) AS df_pos, count(*) FILTER (sentiment = 0) AS df_neg,
    ln((df_pos + 1) / (df_neg + 1)) AS ratio
FROM {term_counts(EXAMPLES, 2, 0)} GROUP BY term HAVING count(*) >= 2
"""

STREAM_BLEND_SCORES = """
SELECT line_no, id, CASE WHEN NOT isnan(blend) THEN blend END AS sentiment
FROM (
    SELECT line_no, id, 0.75 * heavy.sentiment + 0.25 * light.sentiment AS blend
    FROM submission_rows AS heavy JOIN submission_rows AS light USING (line_no, id)
    WHERE heavy.file_name = 'run_03.csv' AND light.file_name = 'run_07.csv')
"""

STREAM_LATEST_PREDICTIONS = f"""
SELECT model_name, id, call_id, scored_at, p FROM {SCORED_CALLS} WHERE id IS NOT NULL AND p IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name, id ORDER BY scored_at DESC NULLS LAST, call_id DESC) = 1
"""

MERGE_WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences, count(*) >= 2 AS in_vocabulary,
    CASE
        WHEN count(*) FILTER (corpus = 'labeled') >= 2 THEN 'labeled'
        WHEN count(*) FILTER (corpus != 'test') >= 2 THEN 'unlabeled'
        WHEN count(*) >= 2 THEN 'test' END AS entered_with
FROM (SELECT corpus, unnest(words) AS word FROM {review_words_sql("true")}) GROUP BY word
"""
