SELECT dataset,
    ['area', 'region', NULL, 'total'][grouping(region_name, administrative_area) + 1] AS geo_level,
    region_name, administrative_area,
    count(*) AS row_count,
    count(DISTINCT uprn) AS distinct_uprns,
    avg(total_floor_area) FILTER (isfinite(total_floor_area)) AS mean_area,
    count(*) FILTER (total_floor_area_known = 1) / count(*) AS measured_share
FROM published_homes LEFT JOIN admin_areas USING (administrative_area)
GROUP BY dataset, ROLLUP (region_name, administrative_area)
