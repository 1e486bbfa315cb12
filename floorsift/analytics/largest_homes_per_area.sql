WITH largest AS (
    SELECT dataset, administrative_area, uprn, max(total_floor_area) AS total_floor_area
    FROM published_homes
    WHERE regexp_full_match(uprn, '\d+') AND replace(uprn, uprn[1], '') <> ''
        AND total_floor_area_known = 1 AND isfinite(total_floor_area)
    GROUP BY ALL
)
SELECT dataset, administrative_area,
    row_number() OVER (
        PARTITION BY dataset, administrative_area ORDER BY total_floor_area DESC, uprn
    )::INTEGER AS size_rank,
    uprn, total_floor_area
FROM largest
QUALIFY size_rank <= 10
