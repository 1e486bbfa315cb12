WITH sightings AS (
    SELECT * FROM typed_rows WHERE is_real AND isfinite(area)
    QUALIFY row_number() OVER (PARTITION BY uprn, delivered_at ORDER BY row_id) = 1
),
marked AS (
    SELECT *, area IS DISTINCT FROM lag(area) OVER in_time
        OR property_type IS DISTINCT FROM lag(property_type) OVER in_time AS starts
    FROM sightings
    WINDOW in_time AS (PARTITION BY uprn ORDER BY delivered_at)
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY uprn ORDER BY delivered_at)::INTEGER AS version_no
    FROM marked
)
SELECT uprn, version_no, property_type, area AS total_floor_area, min(delivered_at) AS valid_from,
    lead(min(delivered_at)) OVER (PARTITION BY uprn ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY uprn, version_no, property_type, area
