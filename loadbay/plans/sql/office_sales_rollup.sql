SELECT (4 - bit_count(grouping(month, clubno, salesregion, officeno)))::INT AS depth,
    month, clubno, salesregion, officeno,
    count(*) AS row_count, count(*) FILTER (upper(transtype) = 'NEW') AS new_rows, count(DISTINCT memberno) AS members,
    coalesce(sum(adminfee), 0)::DECIMAL(28, 2) AS fee_total
FROM base_rows
GROUP BY ROLLUP (month, clubno, salesregion, officeno)
