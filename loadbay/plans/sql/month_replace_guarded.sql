WITH passing AS (
    SELECT month FROM staging_rows s
    GROUP BY month
    HAVING 2 * count(*) >= (SELECT count(*) FROM base_rows b WHERE b.month = s.month)
)
SELECT * EXCLUDE (month) FROM base_rows ANTI JOIN passing USING (month)
UNION ALL
SELECT * EXCLUDE (month) FROM staging_rows WHERE month IS NULL OR month IN (SELECT month FROM passing)
