WITH files AS (
    SELECT file_id, count(*) AS row_count, min(delivered_at) AS delivered_at,
        max(min(delivered_at)) OVER (ORDER BY min(row_id)) AS latest_loaded_at
    FROM property_rows
    GROUP BY file_id
)
SELECT *, date_sub('second', delivered_at, latest_loaded_at) AS seconds_late
FROM files
WHERE delivered_at < latest_loaded_at
