SELECT
    {
        'file_id': file_id, 'line_no': line_no, 'line_text': line_text, 'surplus': field_count - column_count,
        'spare': spare, 'date_text': transactiondate, 'fee_text': adminfee, 'month': strftime(read_date, '%Y%m'),
        'bad_date': transactiondate IS NOT NULL AND read_date IS NULL,
        'bad_fee': adminfee IS NOT NULL AND read_fee IS NULL
    } AS origin,
    * EXCLUDE (file_id, line_no, line_text, field_count, column_count, spare, ymd, read_date, read_fee)
        REPLACE (read_date AS transactiondate, read_fee AS adminfee),
    NULL::TIMESTAMP AS extract_t
FROM (
    SELECT *,
        regexp_extract(
            transactiondate,
            '^[\x00-\x20]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\x00-\x20]*$',
            ['y', 'm', 'd']
        ) AS ymd,
        try_strptime(
            concat_ws('-', ymd['y'], coalesce(nullif(ymd['m'], ''), '1'), coalesce(nullif(ymd['d'], ''), '1')),
            '%Y-%m-%d'
        )::DATE AS read_date,
        try_cast(
            regexp_extract(adminfee, '^[\x00-\x20]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\x00-\x20]*$', 1)
            AS DECIMAL(18, 2)
        ) AS read_fee
    FROM text_records
)
