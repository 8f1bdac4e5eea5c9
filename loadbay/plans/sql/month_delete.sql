SELECT * EXCLUDE (month) FROM base_rows ANTI JOIN staging_rows USING (month)
