"""DuckDB SQL equivalents of the queries in :mod:`textvane.queries.neural` that need no tokenizer."""

SCORED_CALLS = """(
SELECT DISTINCT call_id, model_name, id, scored_at,
    CASE WHEN len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])
        THEN 1 / (1 + exp(least(logits[1]::DOUBLE - logits[2]::DOUBLE, 709))) END AS p
FROM neural_logits)"""

LOGITS_TO_PREDICTIONS = f"SELECT call_id, model_name, id, p FROM {SCORED_CALLS}"
