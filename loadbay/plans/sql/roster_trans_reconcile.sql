SELECT coalesce(r.member_no, t.memberno) AS member_no,
    CASE
        WHEN count(r.member_no) = 0 THEN 'not_in_roster'
        WHEN count(t.memberno) = 0 THEN 'no_transactions'
        WHEN bool_or(t.clubno <> r.club_no) THEN 'other_club'
    END AS finding,
    min(r.club_no) AS roster_club, count(t.memberno) AS trans_rows, max(transactiondate) AS last_date
FROM roster_members r
FULL JOIN (SELECT * FROM member_trans WHERE memberno IS NOT NULL) t ON t.memberno = r.member_no
GROUP BY 1
HAVING finding IS NOT NULL
