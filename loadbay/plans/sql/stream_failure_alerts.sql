WITH failures AS (
    SELECT table_name, run_at,
        date_diff('second', lag(run_at) OVER (PARTITION BY table_name ORDER BY run_at), run_at) AS pause
    FROM logs
    WHERE status = 'FAILED'
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 3600) OVER (PARTITION BY table_name ORDER BY run_at) AS burst FROM failures
)
SELECT table_name, min(run_at) AS first_failed_at, max(run_at) AS last_failed_at, count(*) AS failures
FROM numbered
GROUP BY table_name, burst
HAVING count(*) >= 2
