WITH filled AS (
    SELECT line_no, nullif(COLUMNS(* EXCLUDE (complete, line_no)), '')
    FROM roster_records
    WHERE concat(*COLUMNS(* EXCLUDE (complete, line_no))) <> ''
), dates AS (
    SELECT written,
        regexp_extract(
            written, '^[\x00-\x20]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\x00-\x20]*$', ['y', 'm', 'd']
        ) AS ymd,
        try_strptime(
            concat_ws('-', ymd['y'], coalesce(nullif(ymd['m'], ''), '1'), coalesce(nullif(ymd['d'], ''), '1')),
            '%Y-%m-%d'
        )::DATE AS reading
    FROM (SELECT join_date AS written FROM filled UNION SELECT expiry_date FROM filled)
), readings AS (
    SELECT filled.*, j.reading AS joined, e.reading AS expires,
        try_cast(
            regexp_extract(annual_dues, '^[\x00-\x20]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\x00-\x20]*$', 1)
            AS DECIMAL(18, 2)
        ) AS dues,
        nullif(
            concat_ws(
                ',',
                if(join_date IS NOT NULL AND joined IS NULL, 'join_date', NULL),
                if(expiry_date IS NOT NULL AND expires IS NULL, 'expiry_date', NULL),
                if(annual_dues IS NOT NULL AND dues IS NULL, 'annual_dues', NULL)
            ),
            ''
        ) AS bad_fields
    FROM filled
    LEFT JOIN dates j ON j.written = join_date
    LEFT JOIN dates e ON e.written = expiry_date
)
SELECT * EXCLUDE (joined, expires, dues) REPLACE (joined AS join_date, expires AS expiry_date, dues AS annual_dues),
    if(bad_fields IS NULL, 'table', 'quarantine') AS destination
FROM readings
