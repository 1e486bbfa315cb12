WITH votes AS (
    SELECT code, administrative_area AS by_postcode
    FROM typed_rows JOIN admin_areas USING (administrative_area)
    GROUP BY code, administrative_area
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, administrative_area) = 1
),
unlisted AS (
    SELECT row_id, administrative_area, code, (
        SELECT min(a.administrative_area) FROM admin_areas AS a
        WHERE lower(trim(a.administrative_area, ' ')) = lower(trim(r.administrative_area, ' '))
    ) AS by_name
    FROM typed_rows AS r ANTI JOIN admin_areas USING (administrative_area)
)
SELECT row_id, administrative_area, coalesce(by_name, by_postcode) AS official_area,
    CASE WHEN by_name IS NOT NULL THEN 'spelling' WHEN by_postcode IS NOT NULL THEN 'postcode' END
        AS basis
FROM unlisted LEFT JOIN votes USING (code)
