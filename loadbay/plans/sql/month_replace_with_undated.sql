SELECT b.* EXCLUDE (month) FROM base_rows b ANTI JOIN staging_rows s ON b.month IS NOT DISTINCT FROM s.month
UNION ALL
SELECT * FROM staged_trans
