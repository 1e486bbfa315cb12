WITH names AS (
    SELECT administrative_area AS name, bool_or(listed) AS listed, count(file_id) AS row_count,
        count(DISTINCT file_id) AS file_count, max(delivered_at) AS last_delivered_at
    FROM (
        SELECT administrative_area, false AS listed, file_id, delivered_at FROM property_rows
        UNION ALL
        SELECT administrative_area, true, NULL, NULL FROM admin_areas
    )
    GROUP BY 1
)
SELECT name AS administrative_area,
    CASE WHEN NOT listed THEN 'unknown' WHEN row_count = 0 THEN 'never_delivered'
        ELSE 'delivered' END AS status,
    row_count, file_count, last_delivered_at,
    (
        SELECT min(a.administrative_area) FROM admin_areas AS a
        WHERE NOT listed AND lower(trim(a.administrative_area, ' ')) = lower(trim(name, ' '))
    ) AS suggested_area
FROM names
