SELECT log_key, table_name, run_at, status,
    if(status IN ('SKIPPED', 'FAILED'), regexp_extract(message, '^[^:]*: ([^\n]*)', 1), NULL) AS detail
FROM logs
