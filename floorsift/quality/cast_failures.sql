WITH failures AS (
    SELECT row_id, file_id, 'total_floor_area' AS column_name, total_floor_area AS raw_value
    FROM typed_rows WHERE area IS NULL
    UNION ALL
    SELECT row_id, file_id, 'total_floor_area_known', total_floor_area_known
    FROM typed_rows WHERE flag IS NULL
)
SELECT column_name, raw_value, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
    count(DISTINCT sender) AS sender_count, min(row_id) AS first_row_id
FROM failures LEFT JOIN source_files USING (file_id)
WHERE raw_value IS NOT NULL
GROUP BY ALL
