WITH runs AS (
    SELECT j.table_name, j.root, j.safe_name, file_id, file_name, field_names,
        CASE
            WHEN NOT j.complete THEN 'REFUSED'
            WHEN file_id IS NULL THEN 'SKIPPED'
            WHEN field_names IS NULL THEN 'FAILED'
            ELSE 'SUCCESS'
        END AS status
    FROM jobs j
    LEFT JOIN candidates c ON c.table_name = j.table_name AND candidate_count = 1
    LEFT JOIN usable_layouts u ON u.layout_path = j.layout_path
    WHERE j.job_kind = 'fixed_width'
), loaded AS (
    SELECT r.table_name, r.file_id, count(line_no) AS row_count, len(r.field_names)::INT AS column_count,
        coalesce(sum(len([v FOR v IN field_values IF v <> ''])), 0)::BIGINT AS filled_values,
        concat(root, '_archive/', r.table_name, '/', r.table_name, '_2026-03-02_06-00-00_', file_name) AS archive_key
    FROM runs r
    LEFT JOIN cut_records c ON c.table_name = r.table_name
    WHERE status = 'SUCCESS'
    GROUP BY ALL
)
SELECT table_name, status, loaded.* EXCLUDE (table_name),
    if(status <> 'REFUSED', 'glue_logs/' || safe_name || '_20260302_060000.txt', NULL) AS log_key
FROM runs
LEFT JOIN loaded USING (table_name)
