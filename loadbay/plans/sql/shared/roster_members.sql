SELECT member_no, club_no, prior_member_no
FROM roster_records
WHERE member_no <> ''
QUALIFY row_number() OVER (PARTITION BY member_no ORDER BY line_no DESC) = 1
