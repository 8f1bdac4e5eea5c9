SELECT * FROM base_rows SEMI JOIN staging_rows USING (month)
