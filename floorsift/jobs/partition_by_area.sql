SELECT dataset, nullif(administrative_area, '') AS administrative_area, count(*) AS row_count,
    count(DISTINCT uprn) AS distinct_uprns, min(row_id) AS first_row_id
FROM homes
GROUP BY 1, 2
