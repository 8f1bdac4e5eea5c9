WITH runs AS (
    SELECT j.table_name, j.root, j.safe_name, c.file_id, file_name,
        CASE
            WHEN NOT j.complete THEN 'parameters'
            WHEN c.file_id IS NULL THEN 'file_count'
            WHEN verdict = 'column_count' THEN 'column_count'
            WHEN verdict <> 'accepted' THEN 'column_names'
            ELSE 'loaded'
        END AS outcome
    FROM jobs j
    LEFT JOIN candidates c ON c.table_name = j.table_name AND candidate_count = 1
    LEFT JOIN headers h ON h.file_id = c.file_id
    WHERE j.job_kind = 'monthly_extract'
), added AS (
    SELECT table_name, origin.month AS month
    FROM runs JOIN typed_records ON origin.file_id = runs.file_id AND outcome = 'loaded'
), history AS (
    SELECT 'member_trans' AS table_name, month FROM base_rows
), counted AS (
    SELECT *,
        (SELECT count(*) FROM added WHERE table_name = r.table_name) AS staged_rows,
        (SELECT count(*) FROM history WHERE table_name = r.table_name) AS old_rows,
        (
            SELECT count(*) FROM history SEMI JOIN added USING (table_name, month) WHERE table_name = r.table_name
        ) AS deleted_rows
    FROM runs r
)
SELECT table_name, outcome, staged_rows, deleted_rows, old_rows - deleted_rows + staged_rows AS table_rows,
    if(
        outcome = 'loaded',
        concat(root, '_archive/', table_name, '/', table_name, '_2026-03-02_06-00-00_', file_name),
        NULL
    ) AS archive_key,
    if(outcome <> 'parameters', 'glue_logs/' || safe_name || '_20260302_060000.txt', NULL) AS log_key
FROM counted
