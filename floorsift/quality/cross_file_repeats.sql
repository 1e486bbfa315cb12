SELECT uprn,
    count(*) FILTER (dataset = 'flats') AS flats_rows,
    count(*) FILTER (dataset = 'houses') AS houses_rows,
    count(DISTINCT dataset) = 2 AS in_both,
    min(delivered_at) AS first_delivered_at,
    max(delivered_at) AS last_delivered_at,
    count(DISTINCT area) AS distinct_areas
FROM homes
WHERE uprn IS NOT NULL
GROUP BY uprn
HAVING count(*) >= 2
