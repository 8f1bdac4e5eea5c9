WITH intervals AS (
    SELECT table_name, lag(next_delivery) OVER (PARTITION BY table_name ORDER BY next_delivery) AS last_delivery,
        next_delivery, (next_delivery - last_delivery)::INT AS gap_days
    FROM (SELECT DISTINCT table_name, archived_at::DATE AS next_delivery FROM entries)
), usual AS (
    SELECT table_name, list(gap_days ORDER BY gap_days)[(count(*) + 1) // 2] AS usual_days
    FROM intervals
    WHERE gap_days IS NOT NULL
    GROUP BY table_name
)
SELECT * FROM intervals JOIN usual USING (table_name) WHERE gap_days >= 2 * usual_days
