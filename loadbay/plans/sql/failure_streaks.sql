SELECT f.table_name, min(f.run_at) AS first_failed_at, max(f.run_at) AS last_failed_at, count(*) AS failures,
    s.run_at AS recovered_at, date_diff('second', min(f.run_at), s.run_at) AS outage_seconds
FROM (SELECT * FROM logs WHERE status = 'FAILED') f
ASOF LEFT JOIN (SELECT * FROM logs WHERE status = 'SUCCESS') s ON s.table_name = f.table_name AND f.run_at < s.run_at
GROUP BY f.table_name, s.run_at
