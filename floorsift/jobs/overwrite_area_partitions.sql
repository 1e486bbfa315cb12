WITH sides AS (
    SELECT dataset, administrative_area, false AS is_new FROM published_homes
    UNION ALL
    SELECT dataset, administrative_area, true FROM homes
    WHERE date_trunc('month', delivered_at) = (SELECT date_trunc('month', max(delivered_at)) FROM homes)
),
counted AS (
    SELECT nullif(dataset, '') AS dataset, nullif(administrative_area, '') AS administrative_area,
        count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS new_rows
    FROM sides
    GROUP BY 1, 2
)
SELECT dataset, administrative_area,
    CASE WHEN new_rows = 0 THEN 'kept' WHEN rows_before = 0 THEN 'added' ELSE 'replaced' END AS action,
    rows_before, if(new_rows = 0, rows_before, new_rows) AS rows_after
FROM counted
