SELECT uprn, dataset, address, postcode, administrative_area, total_floor_area,
    total_floor_area_known, min(written_at) AS first_written_at, max(written_at) AS last_written_at,
    count(*) AS copies, count(DISTINCT written_at) AS run_count
FROM published_homes
GROUP BY ALL
