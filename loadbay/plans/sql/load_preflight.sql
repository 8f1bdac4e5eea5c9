SELECT table_name, folder,
    if(complete, catalog_name || '.' || database_name || '.' || table_name, NULL) AS target_name,
    object_count, candidate_count,
    CASE
        WHEN NOT complete THEN 'parameters'
        WHEN object_count = 0 THEN 'empty_folder'
        WHEN candidate_count = 0 THEN 'no_match'
        WHEN candidate_count > 1 THEN 'several'
    END AS problem,
    CASE
        WHEN problem IS NULL THEN 'load'
        WHEN problem = 'parameters' THEN 'refuse'
        WHEN job_kind = 'fixed_width' THEN 'skip'
        ELSE 'fail'
    END AS decision,
    if(problem IS NULL, some_file, NULL) AS file_id
FROM (
    SELECT *,
        (SELECT count(*) FROM landing_files WHERE starts_with(object_key, j.folder)) AS object_count,
        (SELECT count(*) FROM candidates c WHERE c.table_name = j.table_name) AS candidate_count,
        (SELECT min(file_id) FROM candidates c WHERE c.table_name = j.table_name) AS some_file
    FROM jobs j
)
