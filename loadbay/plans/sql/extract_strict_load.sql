WITH turns AS (
    SELECT c.file_id, arrival_no, verdict, count(origin) AS faults, min(origin.line_no) AS first_bad_line,
        CASE WHEN verdict <> 'accepted' THEN 'bad_header' WHEN faults > 0 THEN 'bad_values' ELSE 'loaded' END AS outcome
    FROM candidates c
    JOIN headers USING (file_id)
    LEFT JOIN (SELECT origin FROM typed_records WHERE origin.bad_date OR origin.bad_fee) ON origin.file_id = c.file_id
    WHERE table_name = 'trans_backlog'
    GROUP BY c.file_id, arrival_no, verdict
), parts AS (
    SELECT month, added_in, count(*) AS row_count, sum(adminfee) AS fee,
        if(month IS NULL, NULL, lead(added_in) OVER (PARTITION BY month ORDER BY added_in)) AS deleted_in
    FROM (
        SELECT month, 0 AS added_in, adminfee FROM base_rows
        UNION ALL
        SELECT origin.month, arrival_no, adminfee
        FROM backlog_rows JOIN turns USING (arrival_no)
        WHERE outcome = 'loaded'
    )
    GROUP BY month, added_in
)
SELECT file_id, outcome, if(outcome = 'bad_header', NULL, faults) AS bad_records, first_bad_line,
    coalesce(sum(row_count), 0)::BIGINT AS table_rows, coalesce(sum(fee), 0)::DECIMAL(28, 2) AS table_fee
FROM turns
LEFT JOIN parts ON added_in <= arrival_no AND (deleted_in IS NULL OR deleted_in > arrival_no)
GROUP BY ALL
