SELECT month, clubno, count(*) AS lost_rows, count(DISTINCT transactiondate) AS lost_days,
    min(transactiondate) AS first_lost, max(transactiondate) AS last_lost,
    coalesce(sum(adminfee), 0)::DECIMAL(28, 2) AS lost_fee,
    NOT EXISTS (
        SELECT 1 FROM staging_rows s WHERE s.month = b.month AND s.clubno IS NOT DISTINCT FROM b.clubno
    ) AS club_absent
FROM base_rows b
WHERE month IN (SELECT month FROM staging_rows)
    AND NOT EXISTS (
        SELECT 1 FROM staging_rows s
        WHERE s.transactiondate = b.transactiondate AND s.clubno IS NOT DISTINCT FROM b.clubno
    )
GROUP BY month, clubno
