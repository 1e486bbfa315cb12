WITH sized AS (
    SELECT database_name, array_to_string(segments[:-2], '/') || '/' AS folder,
        count(*) AS file_count,
        count(*) FILTER (row_count = 0) AS empty_files,
        coalesce(sum(row_count), 0)::BIGINT AS row_count,
        sum(size_bytes)::BIGINT AS size_bytes
    FROM data_files
    GROUP BY 1, 2
)
SELECT *, greatest(1, row_count // 131072) AS planned_files, file_count - planned_files AS files_saved
FROM sized
WHERE file_count > planned_files
