SELECT database_name, table_name, signature,
    row_number() OVER (
        PARTITION BY database_name, table_name ORDER BY min(written_at), signature
    )::INTEGER AS version_no,
    count(*) AS file_count,
    coalesce(sum(row_count), 0)::BIGINT AS row_count,
    min(written_at) AS first_written_at,
    max(written_at) AS last_written_at
FROM (
    SELECT *, coalesce(array_to_string([e.column_name || ':' || e.data_type FOR e IN entries], ','), '')
        AS signature
    FROM data_files
)
GROUP BY database_name, table_name, signature
