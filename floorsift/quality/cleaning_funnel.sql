SELECT file_id, file_name,
    count(row_id) AS raw_rows,
    count(*) FILTER (present) AS present_rows,
    count(*) FILTER (present AND area IS NOT NULL) AS numeric_rows,
    count(*) FILTER (present AND area >= 80) AS large_rows,
    count(*) FILTER (survives) AS unique_rows,
    count(*) FILTER (survives AND dataset = 'flats') AS flats_rows,
    count(*) FILTER (survives AND dataset = 'houses') AS houses_rows,
    count(*) FILTER (survives AND dataset IS NULL) AS unrouted_rows
FROM source_files FULL JOIN (
    SELECT *, total_floor_area IS NOT NULL AND total_floor_area_known IS NOT NULL AS present,
        row_id IN (SELECT row_id FROM survivors) AS survives
    FROM typed_rows
) USING (file_id)
GROUP BY 1, 2
