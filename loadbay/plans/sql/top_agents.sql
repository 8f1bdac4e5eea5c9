SELECT month, clubno,
    row_number() OVER (PARTITION BY month, clubno ORDER BY fee_total DESC, row_count DESC, agentid)::INT AS place,
    agentid, row_count, fee_total
FROM (
    SELECT month, clubno, agentid, count(*) AS row_count, coalesce(sum(adminfee), 0)::DECIMAL(28, 2) AS fee_total
    FROM base_rows
    WHERE month IS NOT NULL AND clubno IS NOT NULL AND agentid IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
