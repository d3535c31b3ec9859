"""DuckDB SQL equivalents of the queries in :mod:`textvane.queries.blends`."""

_SCORE = "CASE WHEN NOT isnan(sentiment) THEN sentiment END"
_NORMALIZED_WEIGHTS = """CASE
    WHEN len(weights) > 0 THEN list_transform(weights, lambda w: w / list_sum(weights))
    ELSE list_transform(inputs, lambda name: 1 / len(inputs)) END"""

CHECK_BLEND_REQUESTS = f"""
WITH files AS (SELECT file_name, list((line_no, id) ORDER BY line_no) AS lines FROM submission_rows GROUP BY file_name),
listed AS (
    SELECT request_id, slot, file_name, lines, first(lines) OVER (PARTITION BY request_id ORDER BY slot) AS first_lines
    FROM (SELECT request_id, generate_subscripts(inputs, 1) AS slot, unnest(inputs) AS file_name FROM blend_requests)
    LEFT JOIN files USING (file_name)),
faults AS (
    SELECT request_id, min(slot) FILTER (lines IS NULL) AS absent, min(slot) FILTER (lines != first_lines) AS unlike
    FROM listed GROUP BY request_id)
SELECT request_id,
    CASE
        WHEN blend_method NOT IN ('mean', 'rank_mean', 'logit_mean') THEN 'bad_method'
        WHEN coalesce(len(inputs), 0) = 0 THEN 'no_inputs'
        WHEN len(weights) NOT IN (0, len(inputs)) THEN 'weight_count'
        WHEN len(list_filter(weights, lambda w: isfinite(w))) < len(weights) OR list_sum(weights) = 0 THEN 'bad_weights'
        WHEN absent IS NOT NULL THEN 'missing_file'
        WHEN unlike IS NOT NULL THEN 'id_mismatch'
        ELSE 'ok' END AS status,
    CASE status WHEN 'missing_file' THEN inputs[absent] WHEN 'id_mismatch' THEN inputs[unlike] END AS bad_input,
    CASE WHEN status = 'ok' THEN {_NORMALIZED_WEIGHTS} END AS shares
FROM blend_requests LEFT JOIN faults USING (request_id)
"""

RANK_PERCENTILE = f"""
SELECT file_name, line_no, id,
    row_number() OVER (PARTITION BY file_name ORDER BY {_SCORE} NULLS LAST, line_no) - 1 AS score_rank,
    score_rank / greatest(1, count(*) OVER (PARTITION BY file_name) - 1) AS percentile
FROM submission_rows
"""


def _request_inputs_sql(method: str, statuses: str = "'ok'") -> str:
    return f"""(
    SELECT request_id, len(inputs) AS n_inputs, generate_subscripts(inputs, 1) AS slot,
        unnest(inputs) AS file_name, unnest({_NORMALIZED_WEIGHTS}) AS portion
    FROM blend_requests JOIN ({CHECK_BLEND_REQUESTS}) USING (request_id)
    WHERE coalesce(blend_method, 'mean') = '{method}' AND status IN ({statuses}))"""


BLEND_FILES_MEAN = f"""
SELECT request_id, line_no, id,
    CASE WHEN count(sentiment) = count(*) AND NOT isnan(sum(portion * sentiment))
        THEN sum(portion * sentiment) END AS sentiment
FROM {_request_inputs_sql("mean")} JOIN submission_rows USING (file_name) GROUP BY request_id, line_no, id
"""

BLEND_FILES_RANK_MEAN = f"""
SELECT request_id, line_no, id, sum(portion * percentile) AS sentiment
FROM {_request_inputs_sql("rank_mean")} JOIN ({RANK_PERCENTILE}) USING (file_name) GROUP BY request_id, line_no, id
"""

BLEND_FILES_LOGIT_MEAN = f"""
SELECT request_id, line_no, id,
    CASE WHEN count({_SCORE}) = count(*)
        THEN 1 / (1 + exp(-least(greatest(sum(portion * ln(p / (1 - p))), -50), 50))) END AS sentiment
FROM {_request_inputs_sql("logit_mean")}
JOIN (SELECT *, least(greatest(sentiment, 1e-6), 1 - 1e-6) AS p FROM submission_rows) USING (file_name)
GROUP BY request_id, line_no, id
"""

BLEND_BY_ID = f"""
SELECT request_id, id,
    CASE
        WHEN count(DISTINCT slot) < max(n_inputs) THEN 'missing'
        WHEN count(*) > max(n_inputs) THEN 'repeated'
        WHEN count(*) FILTER (isfinite(sentiment)) < count(*) THEN 'no_score'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN sum(portion * sentiment) END AS sentiment
FROM {_request_inputs_sql("mean", "'ok', 'id_mismatch'")} JOIN submission_rows USING (file_name) GROUP BY request_id, id
"""

_FILE_DIFFERENCES = """
WITH base AS (FROM submission_rows WHERE file_name = (SELECT min(file_name) FROM submission_rows))
SELECT file_name, n_rows,
    (SELECT count(DISTINCT id) FROM base WHERE id NOT IN
        (SELECT id FROM submission_rows own WHERE own.file_name = files.file_name)) AS missing_ids,
    (SELECT count(DISTINCT id) FROM submission_rows own
        WHERE own.file_name = files.file_name AND id NOT IN (SELECT id FROM base)) AS extra_ids,
    (SELECT count(*) FROM (SELECT id FROM submission_rows own
        WHERE own.file_name = files.file_name GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
    bad_scores,
    (SELECT count(DISTINCT line_no) FROM (
        SELECT line_no FROM (
            SELECT line_no, id FROM base
            UNION ALL SELECT line_no, id FROM submission_rows own WHERE own.file_name = files.file_name)
        GROUP BY line_no, id HAVING count(*) = 1)) AS mismatched_lines
FROM (
    SELECT file_name, count(*) AS n_rows, count(*) - count(*) FILTER (isfinite(sentiment)) AS bad_scores
    FROM submission_rows GROUP BY file_name) AS files
"""

ALIGN_PREDICTIONS = (
    f"SELECT *, mismatched_lines = 0 AS aligned FROM ({_FILE_DIFFERENCES})"
)

WRITE_PREDICTIONS = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no, id, {_SCORE} AS sentiment
FROM submission_rows
"""

ARCHIVE_PREDICTIONS = f"""
SELECT file_name || unnest(['.zst', '.tar.gz']) AS file_name, row_no, id, sentiment FROM ({WRITE_PREDICTIONS})
"""


def _blend_by_row_sql(left: str, right: str, left_weight: float) -> str:
    return f"""(
    SELECT row_no, a.id, nullif({left_weight} * a.sentiment + {1 - left_weight} * b.sentiment, 'nan'::DOUBLE) AS sentiment
    FROM {left} a FULL JOIN {right} b USING (row_no) QUALIFY bool_and(a.id IS NOT DISTINCT FROM b.id) OVER ())"""


def _stored_run_sql(file_name: str) -> str:
    return f"(SELECT row_no, id, sentiment FROM ({WRITE_PREDICTIONS}) WHERE file_name = '{file_name}')"


BLEND_COMPRESSED_FILES = f"""
WITH mix AS {_blend_by_row_sql(_stored_run_sql("run_01.csv"), _stored_run_sql("run_03.csv"), 0.25)}
SELECT 'a.csv.bz2' AS file_name, *, '425a' AS magic FROM {_stored_run_sql("run_01.csv")}
UNION ALL SELECT 'b.csv.xz', *, 'fd37' FROM {_stored_run_sql("run_03.csv")}
UNION ALL SELECT 'c.csv', *, '6964' FROM {_stored_run_sql("run_07.csv")}
UNION ALL SELECT 'mix.csv.gz', *, '1f8b' FROM mix
UNION ALL SELECT 'final.csv.zip', *, '504b' FROM {_blend_by_row_sql("mix", _stored_run_sql("run_07.csv"), 0.5)}
"""
