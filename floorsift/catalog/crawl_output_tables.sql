SELECT *, bool_and(data_type IS NOT NULL) OVER (PARTITION BY database_name, table_name) AS registered
FROM discovered_columns
