WITH listed AS (
    SELECT file_id, uprn, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT file_id, uprn FROM typed_rows WHERE is_real)
)
SELECT a.file_id AS file_id_a, b.file_id AS file_id_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM listed AS a JOIN listed AS b ON a.uprn = b.uprn AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
