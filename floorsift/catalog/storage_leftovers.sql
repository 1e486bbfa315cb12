WITH leftovers AS (
    SELECT *, string_split(object_key, '/') AS segments
    FROM output_files ANTI JOIN data_files USING (output_id)
)
SELECT output_id, database_name, object_key,
    CASE
        WHEN list_contains(segments[:-2], '_temporary') THEN 'unfinished_write'
        WHEN len([s FOR s IN segments IF s[1] IN ('_', '.')]) > 0 THEN 'marker_or_hidden'
        WHEN segments[1] = 'output' AND len(segments) >= 3 AND NOT list_contains(segments, '')
            THEN 'broken_file'
        ELSE 'outside_any_table'
    END AS cause,
    size_bytes, written_at
FROM leftovers
