SELECT log_key, parts.name AS table_name, try_strptime(parts.stamp, '%Y%m%d_%H%M%S') AS run_at, message,
    CASE
        WHEN message = 'Job completed successfully' THEN 'SUCCESS'
        WHEN starts_with(message, 'SKIPPED: ') THEN 'SKIPPED'
        WHEN starts_with(message, 'Job failed: ') THEN 'FAILED'
        ELSE 'UNKNOWN'
    END AS status
FROM (
    SELECT *, regexp_extract(log_key, '^glue_logs/(\w+)_(\d{8}_\d{6})\.txt$', ['name', 'stamp']) AS parts FROM run_logs
)
WHERE run_at IS NOT NULL
