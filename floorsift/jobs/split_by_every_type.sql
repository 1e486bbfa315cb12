SELECT coalesce(nullif(lower(trim(property_type, ' ')), ''), 'unknown') AS dataset,
    count(*) AS row_count, count(DISTINCT uprn) AS distinct_uprns,
    count(DISTINCT property_type) AS label_count
FROM survivors
GROUP BY 1
