SELECT archive_key, table_name, archived_at, file_name, size_bytes,
    row_number() OVER (PARTITION BY table_name ORDER BY archived_at, archive_key) AS delivery_no,
    nullif(
        first_value(archive_key) OVER (PARTITION BY table_name, content_tag ORDER BY archived_at, archive_key),
        archive_key
    ) AS repeat_of
FROM entries
