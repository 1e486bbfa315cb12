SELECT file_id, uprn, count(*) AS copies, count(DISTINCT [property_type]) AS type_count,
    min(area) AS min_area, max(area) AS max_area,
    count(DISTINCT coalesce(dataset, 'neither')) > 1 AS route_differs
FROM qualifying
GROUP BY file_id, uprn
HAVING type_count > 1 OR count(DISTINCT area) > 1
