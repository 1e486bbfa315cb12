SELECT file_id, file_name, count(*) AS qualifying_rows
FROM source_files JOIN qualifying USING (file_id)
GROUP BY ALL
