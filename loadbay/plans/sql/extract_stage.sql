SELECT * EXCLUDE (complete, origin) FROM sales_file_rows
UNION ALL
SELECT * FROM staged_trans
WHERE NOT EXISTS (
    SELECT 1 FROM candidates JOIN headers USING (file_id)
    WHERE table_name = 'member_trans' AND candidate_count = 1 AND verdict = 'accepted'
)
