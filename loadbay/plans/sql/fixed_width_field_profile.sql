SELECT table_name, field_name,
    count(*) AS value_count,
    count(*) FILTER (v = '') AS empty_count,
    count(DISTINCT nullif(v, '')) AS distinct_count,
    count(*) FILTER (regexp_full_match(v, '[0-9]+')) AS digit_count,
    max(length(v))::INT AS max_length,
    min(nullif(v, '')) AS min_value,
    max(nullif(v, '')) AS max_value
FROM (SELECT table_name, unnest(field_names) AS field_name, unnest(field_values) AS v FROM cut_records)
GROUP BY ALL
