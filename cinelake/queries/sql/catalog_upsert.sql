SELECT *, NULL::VARCHAR AS source_file FROM movies_raw ANTI JOIN newest_update_rows USING (id)
UNION ALL SELECT * FROM newest_update_rows
