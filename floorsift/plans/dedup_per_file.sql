SELECT file_id, uprn, count(*) OVER (PARTITION BY file_id, uprn) AS copies,
    row_id, id, property_type, total_floor_area, total_floor_area_known
FROM property_rows
QUALIFY row_id = min(row_id) OVER (PARTITION BY file_id, uprn)
