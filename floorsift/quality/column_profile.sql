WITH names AS (
    SELECT unnest([
        'id', 'uprn', 'address', 'postcode', 'administrative_area', 'property_type', 'built_year',
        'habitable_rooms', 'total_floor_area', 'total_floor_area_known', 'surveyed_on', 'notes'
    ]) AS column_name
),
frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (row_id, file_id, delivered_at) FROM property_rows)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    ((SELECT count(*) FROM property_rows) - coalesce(sum(n), 0))::BIGINT AS null_count,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count,
    min(length(value))::INTEGER AS min_length,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
