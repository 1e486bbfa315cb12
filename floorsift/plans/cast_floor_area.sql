SELECT row_id, file_id, uprn, area AS total_floor_area, flag AS total_floor_area_known
FROM typed_rows AS r
WHERE r.total_floor_area IS NOT NULL AND r.total_floor_area_known IS NOT NULL
