SELECT archive_key, size_bytes, content_tag, parts.folder AS table_name,
    parts.name[length(parts.folder) + 2 :] AS rest,
    try_strptime(rest[1:19], '%Y-%m-%d_%H-%M-%S') AS archived_at,
    rest[21:] AS file_name
FROM (
    SELECT *, regexp_extract(archive_key, '_archive/([^/]+)/([^/]+)$', ['folder', 'name']) AS parts FROM archive_files
)
WHERE starts_with(parts.name, parts.folder || '_')
    AND regexp_matches(rest, '(?s)^\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d_.')
    AND archived_at IS NOT NULL
