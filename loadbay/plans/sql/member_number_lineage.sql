WITH RECURSIVE descendants AS (
    SELECT member_no, member_no AS original_member_no, 0 AS hops
    FROM roster_members
    WHERE prior_member_no NOT IN (SELECT member_no FROM roster_members)
    UNION ALL
    SELECT m.member_no, original_member_no, hops + 1
    FROM descendants d
    JOIN roster_members m ON m.prior_member_no = d.member_no
)
SELECT member_no, original_member_no, hops, hops IS NULL AS endless
FROM roster_members
LEFT JOIN descendants USING (member_no)
