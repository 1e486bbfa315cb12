SELECT sender,
    count(DISTINCT file_id) AS file_count,
    count(*) FILTER (row_id IS NULL) AS empty_files,
    count(row_id) AS raw_rows,
    count(*) FILTER (survives AND dataset IS NOT NULL) AS published_rows,
    count(*) FILTER (NOT present) AS incomplete_rows,
    count(*) FILTER (present AND area IS NULL) AS malformed_rows,
    count(*) FILTER (present AND area >= 80 AND NOT survives) AS duplicate_rows,
    (incomplete_rows + malformed_rows + duplicate_rows) / nullif(raw_rows, 0) AS fault_share
FROM source_files FULL JOIN (
    SELECT *, total_floor_area IS NOT NULL AND total_floor_area_known IS NOT NULL AS present,
        row_id IN (SELECT row_id FROM survivors) AS survives
    FROM typed_rows
) USING (file_id)
GROUP BY sender
