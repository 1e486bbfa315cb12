WITH newest AS (
    SELECT * FROM typed_rows WHERE is_real AND isfinite(area)
    QUALIFY row_number() OVER (PARTITION BY uprn ORDER BY delivered_at DESC, row_id) = 1
)
SELECT administrative_area, property_type, count(*) AS home_count,
    count(*) FILTER (area >= 80) AS large_count, large_count / home_count AS large_share,
    median(area::DOUBLE) AS median_area
FROM newest
WHERE dataset IS NOT NULL
GROUP BY administrative_area, property_type
