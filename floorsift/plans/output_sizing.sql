SELECT dataset, count(row_id) AS row_count, count(row_id) / 1024 AS estimated_mb,
    greatest(1, count(row_id) // 131072) AS planned_files
FROM (VALUES ('flats'), ('houses')) AS names (dataset) LEFT JOIN homes USING (dataset)
GROUP BY dataset
