SELECT * EXCLUDE (extract_t, month, is_staged),
    count(*) FILTER (NOT is_staged) AS base_copies, count(*) FILTER (is_staged) AS staged_copies
FROM (
    SELECT *, false AS is_staged FROM base_rows SEMI JOIN staging_rows USING (month)
    UNION ALL
    SELECT *, true FROM staging_rows WHERE month IS NOT NULL
)
GROUP BY ALL
HAVING base_copies <> staged_copies
