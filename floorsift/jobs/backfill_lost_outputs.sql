WITH yields AS (
    SELECT file_id, dataset, count(*) AS homes FROM homes GROUP BY ALL
),
expected AS (
    SELECT run_id, dataset, sum(homes) AS total FROM run_loads JOIN yields USING (file_id) GROUP BY ALL
),
written AS (
    SELECT run_id, dataset, sum(row_count) AS total FROM run_outputs
    GROUP BY ALL HAVING count(row_count) = count(*)
),
proofs AS (
    SELECT file_id, dataset, min(run_id) AS proven_by
    FROM expected JOIN written USING (run_id, dataset, total) JOIN run_loads USING (run_id)
    GROUP BY ALL
)
SELECT file_id, dataset,
    CASE
        WHEN proven_by IS NOT NULL THEN 'published'
        WHEN file_id IN (SELECT file_id FROM run_loads) THEN 'unproven'
        ELSE 'never_loaded'
    END AS status,
    proven_by,
    if(proven_by IS NULL, homes, 0) AS backfilled_rows
FROM yields LEFT JOIN proofs USING (file_id, dataset)
