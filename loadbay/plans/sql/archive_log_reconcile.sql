WITH logged AS (
    SELECT log_key AS object_key, table_name, run_at AS happened_at FROM logs WHERE status = 'SUCCESS'
), archived AS (
    SELECT archive_key, regexp_replace(table_name, '\W+', '_', 'g') AS table_name, archived_at FROM entries
)
SELECT 'not_archived' AS finding, l.*
FROM logged l
ANTI JOIN archived a ON a.table_name = l.table_name AND abs(epoch(archived_at) - epoch(happened_at)) <= 120
UNION ALL
SELECT 'not_logged', a.*
FROM archived a
ANTI JOIN logged l ON a.table_name = l.table_name AND abs(epoch(archived_at) - epoch(happened_at)) <= 120
