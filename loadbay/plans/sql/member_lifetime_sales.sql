WITH RECURSIVE descendants AS (
    SELECT member_no, member_no AS original
    FROM roster_members
    WHERE prior_member_no NOT IN (SELECT member_no FROM roster_members)
    UNION ALL
    SELECT m.member_no, original FROM descendants d JOIN roster_members m ON m.prior_member_no = d.member_no
)
SELECT coalesce(original, memberno) AS original_member_no, count(DISTINCT memberno) AS numbers_used,
    count(*) AS row_count, coalesce(sum(adminfee), 0)::DECIMAL(28, 2) AS fee_total,
    min(transactiondate) AS first_date, max(transactiondate) AS last_date
FROM member_trans
LEFT JOIN descendants ON member_no = memberno
WHERE memberno IS NOT NULL
GROUP BY 1
