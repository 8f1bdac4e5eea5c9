SELECT jobs.*, f.*,
    split_part(object_key, '/', -1) AS file_name,
    row_number() OVER (PARTITION BY table_name ORDER BY modified_at, object_key)::INT AS arrival_no,
    count(*) OVER (PARTITION BY table_name) AS candidate_count
FROM jobs
JOIN landing_files f ON starts_with(object_key, folder)
WHERE if(job_kind = 'fixed_width', ends_with(lower(object_key), '.txt'), ends_with(object_key, '.G0875V00'))
