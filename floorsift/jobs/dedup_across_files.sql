SELECT uprn, dataset, row_id, delivered_at, area AS total_floor_area,
    count(*) OVER same_id AS qualifying_rows, count(DISTINCT file_id) OVER same_id AS file_count
FROM qualifying
WINDOW same_id AS (PARTITION BY uprn)
QUALIFY row_number() OVER (same_id ORDER BY delivered_at DESC, row_id) = 1 AND dataset IS NOT NULL
