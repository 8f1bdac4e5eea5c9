SELECT campaigncode, agenttype, flag_name,
    count(*) FILTER (flag IN ('Y', 'y')) AS yes_rows,
    count(*) FILTER (flag IN ('N', 'n')) AS no_rows,
    count(*) - yes_rows - no_rows AS other_rows,
    yes_rows / nullif(yes_rows + no_rows, 0) AS yes_share,
    coalesce(sum(adminfee) FILTER (flag IN ('Y', 'y')), 0)::DECIMAL(28, 2) AS yes_fee
FROM member_trans UNPIVOT INCLUDE NULLS (flag FOR flag_name IN (COLUMNS('indicator$')))
GROUP BY campaigncode, agenttype, flag_name
