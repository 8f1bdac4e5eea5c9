WITH snapshots AS (
    SELECT arrival_no, modified_at FROM candidates WHERE table_name = 'member_billing'
), versions AS (
    SELECT account_no, plan_code, pay_method, bill_cycle, balance, next_due, status_code, island,
        min(arrival_no) AS first_no, max(arrival_no) AS last_no
    FROM (
        SELECT *, arrival_no - row_number() OVER (PARTITION BY field_values ORDER BY arrival_no) AS island
        FROM billing_accounts
    )
    GROUP BY ALL
)
SELECT versions.* EXCLUDE (island, first_no, last_no),
    row_number() OVER (PARTITION BY account_no ORDER BY first_no)::INT AS version_no,
    opening.modified_at AS valid_from, closing.modified_at AS valid_to
FROM versions
JOIN snapshots opening ON opening.arrival_no = first_no
LEFT JOIN snapshots closing ON closing.arrival_no = last_no + 1
