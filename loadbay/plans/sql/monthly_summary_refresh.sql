SELECT month, clubno, transtype, count(*) AS row_count, count(DISTINCT memberno) AS members,
    coalesce(sum(adminfee), 0)::DECIMAL(28, 2) AS fee_total
FROM (SELECT * FROM base_rows ANTI JOIN staging_rows USING (month) UNION ALL SELECT * FROM staging_rows)
GROUP BY ALL
