SELECT file_id, uprn, count(DISTINCT (street, code)) AS place_count,
    place_count - 1 AS lost_homes, is_real AS is_real_uprn
FROM qualifying
WHERE street IS NOT NULL AND code IS NOT NULL
GROUP BY file_id, uprn, is_real
HAVING place_count > 1
