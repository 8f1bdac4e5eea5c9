SELECT table_name,
    count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'SKIPPED') AS skipped,
    count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'UNKNOWN') AS unclear,
    max(run_at) AS last_run_at, arg_max(status, run_at) AS last_status,
    max(run_at) FILTER (status = 'SUCCESS') AS last_success_at,
    date_diff('second', max(run_at) FILTER (status = 'SUCCESS'), max(max(run_at)) OVER ()) AS stale_seconds
FROM logs
GROUP BY table_name
