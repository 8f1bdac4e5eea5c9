WITH pairs AS (
    SELECT coalesce(n.arrival_no, o.arrival_no + 1) AS arrival_no, coalesce(n.account_no, o.account_no) AS account_no,
        n.field_names, o.field_values AS old_values, n.field_values AS new_values
    FROM billing_accounts o
    FULL JOIN billing_accounts n ON n.account_no = o.account_no AND n.arrival_no = o.arrival_no + 1
), compared AS (
    SELECT file_id, pairs.* FROM pairs JOIN candidates USING (arrival_no)
    WHERE table_name = 'member_billing' AND arrival_no > 1
)
SELECT * FROM (
    SELECT file_id, account_no, unnest(field_names) AS field_name, 'changed' AS change_kind,
        unnest(old_values) AS old_value, unnest(new_values) AS new_value
    FROM compared
)
WHERE old_value <> new_value
UNION ALL
SELECT file_id, account_no, NULL, if(old_values IS NULL, 'added', 'dropped'), NULL, NULL
FROM compared
WHERE old_values IS NULL OR new_values IS NULL
