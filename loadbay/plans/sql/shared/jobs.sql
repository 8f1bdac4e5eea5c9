SELECT *,
    rtrim(regexp_replace(raw_file_folder, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '/') AS root,
    root || '/' || table_name || '/' AS folder,
    regexp_replace(table_name, '[^A-Za-z0-9_]+', '_', 'g') AS safe_name,
    coalesce(
        table_name <> '' AND catalog_name <> '' AND database_name <> ''
            AND (job_kind <> 'fixed_width' OR input_path <> '' AND layout_path <> ''),
        false
    ) AS complete
FROM load_jobs
