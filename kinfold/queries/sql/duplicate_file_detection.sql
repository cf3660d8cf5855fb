SELECT file_id,
       first_value(file_id) OVER (
           PARTITION BY file_kind, source_store, coalesce(csv_text, '')
           ORDER BY received_at, file_id) AS original_file_id,
       file_id <> original_file_id AS is_duplicate,
       length(coalesce(csv_text, '')) AS content_length
FROM export_files
