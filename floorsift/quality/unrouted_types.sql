SELECT property_type, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
    count(*) / (SELECT count(*) FROM survivors) AS share,
    CASE lower(trim(property_type, ' ')) WHEN 'flat' THEN 'flats' WHEN 'house' THEN 'houses' END
        AS near_dataset
FROM survivors
WHERE dataset IS NULL
GROUP BY property_type
