WITH compared AS (
    SELECT database_name, table_name, column_name,
        d.data_type AS found_type, c.data_type AS old_type, d.file_count
    FROM discovered_columns AS d
    FULL JOIN catalog_columns AS c USING (database_name, table_name, column_name)
),
judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM data_files AS f
            WHERE f.database_name = x.database_name AND f.table_name = x.table_name
        ) THEN 'table_missing'
        WHEN file_count IS NOT NULL AND found_type IS NULL THEN 'conflict'
        WHEN count(file_count) OVER whole > count(found_type) OVER whole THEN 'held'
        WHEN count(old_type) OVER whole = 0 THEN 'table_added'
        WHEN old_type IS NULL THEN 'added'
        WHEN file_count IS NULL THEN 'missing'
        WHEN found_type <> old_type THEN 'retyped'
        ELSE 'unchanged'
    END AS change
    FROM compared AS x
    WINDOW whole AS (PARTITION BY database_name, table_name)
)
SELECT database_name, table_name, column_name, change, old_type,
    if(change IN ('table_added', 'added', 'retyped'), found_type, old_type) AS new_type
FROM judged
