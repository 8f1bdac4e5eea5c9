SELECT field['member_no'] AS member_no, field['full_name'] AS full_name, field['town'] AS town,
    field['affiliate_code'] AS affiliate_code, field['valid_to'] AS valid_to
FROM (
    SELECT line_no, map(list(field_name), list(trim(try(decode(bytes)), ' '))) AS field
    FROM (
        SELECT f.line_no, field_name,
            unhex(hex(line_text)[2 * field_start::BIGINT - 1 : 2 * field_end::BIGINT]) AS bytes
        FROM candidates
        JOIN usable_layouts USING (layout_path)
        JOIN layout_rows USING (layout_path)
        JOIN fixed_lines f USING (file_id)
        WHERE table_name = 'affiliate_members' AND candidate_count = 1
    )
    GROUP BY line_no
)
