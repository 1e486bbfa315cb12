WITH ranked AS (
    SELECT *, row_number() OVER (peers ORDER BY area) AS position, count(*) OVER peers AS n
    FROM typed_rows
    WHERE isfinite(area)
    WINDOW peers AS (PARTITION BY administrative_area, property_type)
),
fenced AS (
    SELECT row_id, area AS total_floor_area,
        max(area) FILTER (position = (n + 3) // 4) OVER peers AS lower_quartile,
        max(area) FILTER (position = (3 * n + 3) // 4) OVER peers AS upper_quartile
    FROM ranked
    WINDOW peers AS (PARTITION BY administrative_area, property_type)
)
SELECT *, CASE
    WHEN total_floor_area > upper_quartile + 3 * (upper_quartile::DOUBLE - lower_quartile) THEN 'high'
    WHEN total_floor_area < lower_quartile - 3 * (upper_quartile::DOUBLE - lower_quartile) THEN 'low'
END AS side
FROM fenced
WHERE side IS NOT NULL
