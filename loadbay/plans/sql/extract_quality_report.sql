SELECT h.file_id,
    count(origin) AS record_count,
    (
        SELECT count(*) FROM extract_lines l
        WHERE l.file_id = h.file_id AND regexp_full_match(line_text, '[\x00-\x20]*')
    ) AS blank_lines,
    count(*) FILTER (origin.surplus < 0) AS short_records,
    count(*) FILTER (origin.surplus > 0) AS long_records,
    count(origin.spare) AS dropped_values,
    count(origin) - count(DISTINCT origin.line_text) AS repeated_records,
    count(origin) - count(transactiondate) AS undated_records,
    count(*) FILTER (origin.bad_date) AS bad_dates,
    count(*) FILTER (origin.bad_fee) AS bad_fees,
    min(transactiondate) AS first_date,
    max(transactiondate) AS last_date,
    coalesce(sum(adminfee), 0)::DECIMAL(28, 2) AS fee_total
FROM headers h
LEFT JOIN typed_records ON origin.file_id = h.file_id
WHERE verdict = 'accepted'
GROUP BY h.file_id
