WITH bands AS (
    SELECT dataset,
        CASE total_floor_area_known WHEN 1 THEN 'measured' WHEN 0 THEN 'modelled'
            ELSE 'unknown' END AS basis,
        greatest(0, least(300, floor(total_floor_area::DOUBLE / 20) * 20))::INTEGER AS band_start,
        count(*) AS row_count
    FROM published_homes
    WHERE isfinite(total_floor_area)
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER peers AS share,
    sum(row_count) OVER (peers ORDER BY band_start) / sum(row_count) OVER peers AS cumulative_share
FROM bands
WINDOW peers AS (PARTITION BY dataset, basis)
