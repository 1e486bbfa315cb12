WITH firsts AS (
    SELECT *, min(row_id) FILTER (total_floor_area_known IS NOT NULL AND area >= 80)
        OVER (PARTITION BY file_id, uprn) AS first_row_id
    FROM typed_rows
)
SELECT row_id, file_id, uprn, total_floor_area,
    CASE
        WHEN total_floor_area_known IS NULL THEN 'null_flag'
        WHEN total_floor_area IS NULL THEN 'null_area'
        WHEN area IS NULL THEN 'malformed_area'
        WHEN area < 80 THEN 'too_small'
        WHEN row_id <> first_row_id THEN 'duplicate'
        WHEN dataset IS NULL THEN 'other_type'
    END AS reason,
    if(reason = 'duplicate', first_row_id, NULL) AS kept_row_id
FROM firsts
WHERE reason IS NOT NULL
