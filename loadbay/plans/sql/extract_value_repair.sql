WITH faulty AS (
    SELECT origin, transactiondate AS read_date, adminfee AS read_fee,
        regexp_replace(origin.date_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d,
        regexp_replace(origin.fee_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f,
        CASE
            WHEN regexp_full_match(d, '\d\d?/\d\d?/\d{4}') THEN try_strptime(d, '%m/%d/%Y')
            WHEN regexp_full_match(d, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(d, '%d.%m.%Y')
            WHEN regexp_full_match(d, '\d{8}') THEN try_strptime(d, '%Y%m%d')
        END::DATE AS any_date,
        if(year(any_date) >= 1, any_date, NULL) AS repaired_date,
        regexp_extract(f, '[0-9][0-9,.]*') AS n,
        CASE
            WHEN NOT regexp_full_match(n, '(\d+|\d{1,3}(,\d{3})+)(\.\d+)?') THEN NULL
            WHEN f IN (n, '$' || n) THEN try_cast(replace(n, ',', '') AS DECIMAL(18, 2))
            WHEN f IN ('(' || n || ')', n || '-') THEN -try_cast(replace(n, ',', '') AS DECIMAL(18, 2))
        END AS repaired_fee
    FROM typed_records
    WHERE origin.bad_date OR origin.bad_fee
)
SELECT origin.file_id, origin.line_no,
    coalesce(read_date, repaired_date) AS transactiondate,
    CASE
        WHEN d IS NULL THEN 'missing' WHEN read_date IS NOT NULL THEN 'ok'
        WHEN repaired_date IS NOT NULL THEN 'repaired' ELSE 'bad'
    END AS date_state,
    coalesce(read_fee, repaired_fee) AS adminfee,
    CASE
        WHEN f IS NULL THEN 'missing' WHEN read_fee IS NOT NULL THEN 'ok'
        WHEN repaired_fee IS NOT NULL THEN 'repaired' ELSE 'bad'
    END AS fee_state
FROM faulty
