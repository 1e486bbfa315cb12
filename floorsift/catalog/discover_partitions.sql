WITH partitioned AS (
    SELECT *, nullif(
        [f FOR f IN folders IF starts_with(f, 'administrative_area=')][1][21:],
        '__HIVE_DEFAULT_PARTITION__'
    ) AS escaped
    FROM data_files
    WHERE len(folders) > 0 AND len([f FOR f IN folders IF NOT contains(f, '=')]) = 0
)
SELECT database_name, table_name, array_to_string(folders, '/') AS partition_path,
    url_decode(regexp_replace(replace(escaped, '%', '%25'), '%25([0-9A-Fa-f]{2})', '%\1', 'g'))
        AS administrative_area,
    count(*) AS file_count,
    coalesce(sum(row_count), 0)::BIGINT AS row_count,
    sum(size_bytes)::BIGINT AS size_bytes,
    max(written_at) AS last_written_at
FROM partitioned
GROUP BY 1, 2, 3, 4
