SELECT store, dataset, stored_day, count(*) AS rows_before,
    count(*) FILTER (NOT erased) AS rows_after,
    count(DISTINCT uprn) FILTER (erased) AS erased_uprns,
    CASE WHEN NOT bool_or(erased) THEN 'kept' WHEN bool_and(erased) THEN 'emptied'
        ELSE 'rewritten' END AS action
FROM (
    SELECT *, coalesce(uprn IN (
        SELECT uprn FROM erasure_requests
        WHERE regexp_full_match(uprn, '[0-9]+') AND replace(uprn, left(uprn, 1), '') <> ''
    ), false) AS erased
    FROM (
        SELECT 'published' AS store, dataset, written_at::DATE AS stored_day, uprn
        FROM published_homes
        UNION ALL
        SELECT 'history', NULL, delivered_at::DATE, uprn FROM property_rows
    )
)
GROUP BY ALL
