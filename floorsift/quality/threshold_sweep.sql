WITH minimums AS (
    SELECT range::INTEGER AS minimum_area FROM range(40, 201, 10)
),
kept AS (
    SELECT minimum_area, row_id, dataset
    FROM minimums JOIN typed_rows ON area >= minimum_area AND total_floor_area_known IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY minimum_area, file_id, uprn ORDER BY row_id) = 1
)
SELECT minimum_area,
    count(row_id) FILTER (dataset = 'flats') AS flats_rows,
    count(row_id) FILTER (dataset = 'houses') AS houses_rows,
    count(row_id) FILTER (dataset IS NULL) AS unrouted_rows
FROM minimums LEFT JOIN kept USING (minimum_area)
GROUP BY minimum_area
