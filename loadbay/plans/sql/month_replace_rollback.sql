SELECT phase, month, count(*) AS row_count, count(extract_t) AS stamped_rows, count(DISTINCT memberno) AS members,
    coalesce(sum(adminfee), 0)::DECIMAL(28, 2) AS fee_total
FROM (
    SELECT 'replaced' AS phase, * FROM base_rows ANTI JOIN staging_rows USING (month)
    UNION ALL
    SELECT 'replaced', * FROM staging_rows
    UNION ALL
    SELECT 'rolled_back', * FROM base_rows
)
GROUP BY ALL
