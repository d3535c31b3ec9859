"""DuckDB SQL equivalents of the queries in :mod:`textvane.queries.terms`."""

from textvane.queries.text_sql import review_words_sql

LABELED = "corpus = 'labeled'"
EXAMPLES = "corpus = 'labeled' AND sentiment IN (0, 1)"
TEST = "corpus = 'test'"

_N_EXAMPLES = "(SELECT count(*) FROM labeled_reviews WHERE sentiment IN (0, 1))"


def term_counts(
    condition: str, max_word_ngram: int = 2, max_char_ngram: int = 5
) -> str:
    """Build SQL for the term frequency ``tf`` and length ``n`` of each n-gram per review matching ``condition``."""
    return f"""(
    WITH reviews AS MATERIALIZED {review_words_sql(condition)},
    long_words AS (SELECT line_no, sentiment, list_filter(words, lambda word: length(word) > 1) AS words FROM reviews),
    padded AS (SELECT line_no, sentiment, ' ' || unnest(words) || ' ' AS word FROM reviews),
    occurrences AS (
        SELECT line_no, sentiment, 'word' AS block, n,
            unnest(list_transform(
                range(len(words) - n + 1), lambda i: array_to_string(words[i + 1:i + n], ' '))) AS term
        FROM (SELECT *, unnest(range(1, {max_word_ngram + 1})) AS n FROM long_words)
        UNION ALL
        SELECT line_no, sentiment, 'char', n, substr(word, unnest(range(length(word) - n + 1)) + 1, n)
        FROM (SELECT *, unnest(range(3, {max_char_ngram + 1})) AS n FROM padded))
    SELECT *, count(*) AS tf FROM occurrences GROUP BY ALL)"""


def _term_stats_sql(max_char_ngram: int) -> str:
    return f"""(
    SELECT block, term, count(*) AS df, count(*) FILTER (sentiment = 1) AS df_pos, sum(tf)::BIGINT AS total
    FROM {term_counts(EXAMPLES, 2, max_char_ngram)} GROUP BY block, term)"""


def _vocabulary_sql(
    max_char_ngram: int, frequency_col: str, max_terms: int = 200_000
) -> str:
    return f"""(
    SELECT *, ln((1 + {_N_EXAMPLES}) / (1 + df)) + 1 AS idf, ln((df_pos + 1) / (df - df_pos + 1)) AS ratio,
        (row_number() OVER (ORDER BY block DESC, term) - 1)::INT AS feature_index
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY block ORDER BY {frequency_col} DESC, term))::INT AS term_rank
        FROM {_term_stats_sql(max_char_ngram)} WHERE df >= 2 AND df <= 0.95 * {_N_EXAMPLES})
    WHERE term_rank <= {max_terms})"""


def _tfidf_sql(condition: str, max_char_ngram: int) -> str:
    return f"""(
    SELECT line_no, term, feature_index,
        (1 + ln(tf)) * idf / sqrt(sum(((1 + ln(tf)) * idf) ** 2) OVER (PARTITION BY line_no, block)) AS value
    FROM {term_counts(condition, 2, max_char_ngram)} JOIN {_vocabulary_sql(max_char_ngram, "total")} USING (block, term))"""


WORD_NGRAM_COUNTS = (
    f"SELECT line_no, term, n::INT AS n, tf FROM {term_counts(LABELED, 2, 0)}"
)

CHAR_NGRAM_COUNTS = f"SELECT line_no, term, tf FROM {term_counts(LABELED, 0, 5)}"

TERM_STATS = f"SELECT block, term, df, total FROM {_term_stats_sql(5)}"

TOP_TERMS = (
    f"SELECT block, term, df, total, term_rank FROM {_vocabulary_sql(5, 'total', 2000)}"
)

FIT_VOCABULARY = (
    f"SELECT block, term, df, idf, feature_index FROM {_vocabulary_sql(5, 'total')}"
)

NB_LOG_RATIO = f"SELECT block, term, df_pos, df - df_pos AS df_neg, ratio FROM {_vocabulary_sql(4, 'df')}"

FOLD_VOCABULARIES = f"""
WITH examples AS (
    SELECT line_no, min(fold) AS own_fold FROM labeled_reviews LEFT JOIN heldout_scores USING (line_no)
    WHERE sentiment IN (0, 1) GROUP BY line_no),
training AS (
    SELECT fold, line_no, count(*) OVER (PARTITION BY fold) AS n_examples
    FROM (SELECT DISTINCT own_fold AS fold FROM examples WHERE own_fold IS NOT NULL)
    JOIN examples ON own_fold IS DISTINCT FROM fold),
counts AS (
    SELECT fold, term, n_examples, count(*) AS df, sum(sentiment) AS df_pos, sum(tf) AS total
    FROM training JOIN {term_counts(EXAMPLES, 2, 0)} USING (line_no) GROUP BY ALL)
SELECT fold, term, df, ln((1 + n_examples) / (1 + df)) + 1 AS idf, ln((df_pos + 1) / (df - df_pos + 1)) AS ratio
FROM counts WHERE df >= 2 AND df <= 0.95 * n_examples
QUALIFY row_number() OVER (PARTITION BY fold ORDER BY total DESC, term) <= 200000
"""

TFIDF_FEATURES = f"SELECT line_no, term, value FROM {_tfidf_sql(EXAMPLES, 0)}"

NB_FEATURES = f"""
SELECT line_no, block, term, ratio AS value
FROM {term_counts(EXAMPLES, 2, 4)} JOIN {_vocabulary_sql(4, "df")} USING (block, term)
"""

TFIDF_UNION_FEATURES = f"""
SELECT line_no, coalesce(indices, []) AS indices, coalesce(vals, []) AS vals
FROM test_reviews LEFT JOIN (
    SELECT line_no, list(feature_index ORDER BY feature_index) AS indices, list(value ORDER BY feature_index) AS vals
    FROM {_tfidf_sql(TEST, 5)} GROUP BY line_no) USING (line_no)
"""

JOINED_UNION_FEATURES = (
    f"SELECT line_no, indices::BIGINT[] AS indices, vals FROM ({TFIDF_UNION_FEATURES})"
)

RELOADED_NB_FEATURES = NB_FEATURES

BINARY_TERMS = f"""
SELECT line_no, coalesce(list(feature_index ORDER BY feature_index) FILTER (block IS NOT NULL), []) AS indices,
    (count(*) FILTER (block = 'word'))::INT AS n_word, (count(*) FILTER (block = 'char'))::INT AS n_char
FROM test_reviews
LEFT JOIN (FROM {term_counts(TEST, 2, 4)} JOIN {_vocabulary_sql(4, "df")} USING (block, term)) USING (line_no)
GROUP BY line_no
"""
