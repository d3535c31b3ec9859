"""DuckDB SQL equivalents of the queries in :mod:`textvane.queries.evaluation`."""

_MODEL_SUFFIXES = "abcde"
_VALID_SCORES = """(
SELECT DISTINCT line_no, model_name, fold, p, sentiment FROM heldout_scores JOIN labeled_reviews USING (line_no)
WHERE isfinite(p) AND sentiment IN (0, 1))"""


def _auc(scores: str, group_cols: str) -> str:
    """Build a subquery for class counts and AUC per group, using the sum of the positive examples' mid-ranks."""
    return f"""(
    SELECT {group_cols}, count(*) FILTER (sentiment = 1) AS n_pos, count(*) FILTER (sentiment = 0) AS n_neg,
        (sum(mid_rank * sentiment) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY p)
            + (count(*) OVER (PARTITION BY {group_cols}, p) - 1) / 2 AS mid_rank
        FROM {scores})
    GROUP BY {group_cols})"""


def _columns(suffixes: str) -> str:
    return ", ".join(
        f"max(p) FILTER (model_name = 'base_{x}' AND isfinite(p)) AS p_{x}"
        for x in suffixes
    )


def _mean(template: str) -> str:
    return f"({' + '.join(template.format(p=f'p_{x}') for x in _MODEL_SUFFIXES)}) / 5"


def _alpha_grid_sql(table: str, first_col: str, second_col: str) -> str:
    return f"""(
    SELECT *, step * 0.05::DOUBLE AS alpha, alpha * {first_col} + (1 - alpha) * {second_col} AS p
    FROM (SELECT *, unnest(range(21))::INT AS step FROM {table}))"""


def _chain_step_sql(number: int) -> str:
    return f""",
    mixes_{number} AS MATERIALIZED {_alpha_grid_sql(f"blend_{number - 1}", "blend", f"p_{_MODEL_SUFFIXES[number]}")},
    best_{number} AS MATERIALIZED (FROM {_auc(f"mixes_{number}", "alpha")} ORDER BY auc DESC, alpha LIMIT 1),
    blend_{number} AS (
        SELECT * EXCLUDE (blend, step, alpha, p), p AS blend
        FROM mixes_{number} SEMI JOIN best_{number} USING (alpha))"""


ROC_AUC = f"""
SELECT model_name, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
FROM (SELECT DISTINCT model_name FROM heldout_scores) LEFT JOIN {_auc(_VALID_SCORES, "model_name")} USING (model_name)
"""

FOLD_AUCS = f"FROM {_auc(_VALID_SCORES, 'model_name, fold')}"

FOLD_AUC_SUMMARY = f"""
SELECT model_name, count(auc)::INT AS n_folds, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc,
    min(auc) AS min_auc, max(auc) AS max_auc
FROM (SELECT DISTINCT model_name FROM heldout_scores) LEFT JOIN ({FOLD_AUCS}) USING (model_name)
GROUP BY model_name
"""

OOF_REPORT = f"""
WITH bases AS (FROM {_VALID_SCORES} WHERE model_name IN {tuple(f"base_{x}" for x in _MODEL_SUFFIXES)}),
scoped AS (
    SELECT 'fold' AS scope, model_name, fold, sentiment, p FROM bases
    UNION ALL SELECT 'pooled', model_name, 0, sentiment, p FROM bases
    UNION ALL SELECT 'mean', 'mean', fold, sentiment, {_mean("{p}")}
    FROM (
        SELECT fold, sentiment, {_columns(_MODEL_SUFFIXES)} FROM bases
        GROUP BY line_no, fold, sentiment HAVING count(*) = 5))
SELECT scope, model_name, fold, n_pos + n_neg AS n_rows, auc FROM {_auc("scoped", "scope, model_name, fold")}
"""

BLEND_PAIR = f"""
SELECT *, 0.5 * p_a + 0.5 * p_b AS p
FROM (SELECT line_no, {_columns("ab")} FROM heldout_scores WHERE model_name IN ('base_a', 'base_b') GROUP BY line_no)
"""

LEVEL1_MATRIX = f"""
SELECT *, {" AND ".join(f"p_{x} IS NOT NULL" for x in _MODEL_SUFFIXES)} AS complete
FROM (
    SELECT line_no, sentiment, {_columns(_MODEL_SUFFIXES)} FROM labeled_reviews LEFT JOIN heldout_scores USING (line_no)
    WHERE sentiment IN (0, 1) GROUP BY line_no, sentiment)
"""

SEARCH_ALPHA = f"""
WITH pairs AS (FROM ({LEVEL1_MATRIX}) WHERE p_a IS NOT NULL AND p_b IS NOT NULL)
SELECT step, step * 0.05::DOUBLE AS alpha, coalesce(n_pos + n_neg, 0) AS n_rows, auc,
    auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, step) = 1 AS best
FROM (SELECT unnest(range(21))::INT AS step) LEFT JOIN {_auc(_alpha_grid_sql("pairs", "p_a", "p_b"), "step")} USING (step)
"""

_CHAIN_RESULTS = " UNION ALL ".join(
    f"SELECT {n} AS round_no, 'base_{_MODEL_SUFFIXES[n]}' AS model_name, alpha, auc FROM best_{n}"
    for n in range(1, 5)
)

CHAIN_ALPHA_SEARCH = f"""
WITH blend_0 AS (SELECT *, p_a AS blend FROM ({LEVEL1_MATRIX}) WHERE complete){"".join(map(_chain_step_sql, range(1, 5)))}
FROM ({_CHAIN_RESULTS}) WHERE auc IS NOT NULL
"""

_CLIPPED = "least(greatest({p}, 1e-6), 1 - 1e-6)"

COMPARE_BLEND_METHODS = f"""
WITH lines AS (FROM ({LEVEL1_MATRIX}) WHERE complete),
blends AS (
    SELECT 'mean' AS blend_method, sentiment, {_mean("{p}")} AS p FROM lines
    UNION ALL SELECT 'rank_mean', sentiment, {_mean("row_number() OVER (ORDER BY {p}, line_no)")} FROM lines
    UNION ALL SELECT 'logit_mean', sentiment, {_mean(f"ln({_CLIPPED} / (1 - {_CLIPPED}))")} FROM lines)
SELECT blend_method, coalesce(n_pos + n_neg, 0) AS n_rows, auc
FROM (SELECT unnest(['mean', 'rank_mean', 'logit_mean']) AS blend_method)
LEFT JOIN {_auc("blends", "blend_method")} USING (blend_method)
"""
