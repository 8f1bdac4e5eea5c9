WITH counts AS (
    SELECT column_name, v, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (extract_t))::VARCHAR FROM member_trans)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (starts_with(v, ' ') OR ends_with(v, ' ')), 0)::BIGINT AS padded_count,
    count(v) AS distinct_count,
    max(length(v))::INT AS max_length,
    first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    max(n) FILTER (v IS NOT NULL) AS top_count
FROM (SELECT column_name FROM (DESCRIBE member_trans) WHERE column_name <> 'extract_t')
LEFT JOIN counts USING (column_name)
GROUP BY column_name
