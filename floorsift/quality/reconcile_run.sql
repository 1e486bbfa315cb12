WITH listed AS (
    SELECT * FROM run_listings WHERE object_key LIKE '%.csv'
),
loaded AS (
    SELECT run_id, file_id, file_name AS object_key, delivered_at AS modified_at
    FROM run_loads LEFT JOIN source_files USING (file_id)
),
facts AS (
    SELECT run_id, 'seen' AS fact, 0 AS amount FROM run_listings
    UNION ALL SELECT run_id, 'listed', 1 FROM listed
    UNION ALL SELECT run_id, 'loaded', 1 FROM loaded
    UNION ALL SELECT run_id, 'unloaded', 1
        FROM listed ANTI JOIN loaded USING (run_id, object_key, modified_at)
    UNION ALL SELECT run_id, 'unlisted', 1
        FROM loaded ANTI JOIN listed USING (run_id, object_key, modified_at)
    UNION ALL SELECT run_id, 'rows', 1 FROM run_loads JOIN property_rows USING (file_id)
    UNION ALL SELECT run_id, 'expected ' || dataset, 1 FROM run_loads JOIN homes USING (file_id)
    UNION ALL SELECT run_id, 'footer ' || dataset, coalesce(row_count, 0) FROM run_outputs
    UNION ALL SELECT run_id, 'broken', 1 FROM run_outputs WHERE row_count IS NULL
)
SELECT run_id,
    sum(if(fact = 'listed', amount, 0))::BIGINT AS listed_files,
    sum(if(fact = 'loaded', amount, 0))::BIGINT AS loaded_files,
    sum(if(fact = 'unloaded', amount, 0))::BIGINT AS unloaded_files,
    sum(if(fact = 'unlisted', amount, 0))::BIGINT AS unlisted_files,
    sum(if(fact = 'rows', amount, 0))::BIGINT AS loaded_rows,
    sum(if(fact = 'expected flats', amount, 0))::BIGINT AS expected_flats,
    sum(if(fact = 'expected houses', amount, 0))::BIGINT AS expected_houses,
    sum(if(fact = 'footer flats', amount, 0))::BIGINT AS footer_flats,
    sum(if(fact = 'footer houses', amount, 0))::BIGINT AS footer_houses,
    sum(if(fact = 'broken', amount, 0))::BIGINT AS broken_files,
    unloaded_files + unlisted_files + broken_files = 0
        AND expected_flats = footer_flats AND expected_houses = footer_houses AS balanced
FROM facts
GROUP BY run_id
