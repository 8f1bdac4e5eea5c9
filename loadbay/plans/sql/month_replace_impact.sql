WITH b AS (SELECT month, count(*) AS n, sum(adminfee) AS fee FROM base_rows GROUP BY month),
    s AS (SELECT month, count(*) AS n, sum(adminfee) AS fee FROM staging_rows GROUP BY month)
SELECT coalesce(b.month, s.month) AS month,
    CASE
        WHEN s.n IS NULL THEN 'kept' WHEN s.month IS NULL THEN 'appended' WHEN b.n IS NULL THEN 'added' ELSE 'replaced'
    END AS effect,
    coalesce(b.n, 0) AS base_rows,
    coalesce(s.n, 0) AS staged_rows,
    CASE effect WHEN 'kept' THEN b.n WHEN 'appended' THEN coalesce(b.n, 0) + s.n ELSE s.n END AS rows_after,
    coalesce(b.fee, 0)::DECIMAL(28, 2) AS fee_before,
    (coalesce(s.fee, 0) + if(effect IN ('kept', 'appended'), fee_before, 0))::DECIMAL(28, 2) AS fee_after
FROM b
FULL JOIN s ON b.month IS NOT DISTINCT FROM s.month
