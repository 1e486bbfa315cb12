-- Common table expressions that every statement may use.
trimmed_rows AS (
    SELECT *,
        lower(trim(total_floor_area, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
            AS area_text,
        trim(total_floor_area_known, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
            AS flag_text
    FROM property_rows
),
typed_rows AS (
    SELECT * EXCLUDE (area_text, flag_text),
        CASE
            WHEN regexp_full_match(area_text, 'nan|[+-]?inf(inity)?') THEN area_text::FLOAT
            WHEN regexp_full_match(area_text, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[fd]?')
            THEN coalesce(
                TRY_CAST(rtrim(area_text, 'fd') AS FLOAT),
                CASE WHEN area_text LIKE '-%' THEN '-inf' ELSE 'inf' END::FLOAT
            )
        END AS area,
        CASE
            WHEN regexp_full_match(flag_text, '[+-]?\.\d+') THEN 0
            WHEN regexp_full_match(flag_text, '[+-]?\d+\.?\d*')
            THEN TRY_CAST(split_part(flag_text, '.', 1) AS INTEGER)
        END AS flag,
        coalesce(regexp_full_match(uprn, '\d+') AND replace(uprn, uprn[1], '') <> '', false)
            AS is_real,
        nullif(trim(regexp_replace(lower(address), '[ ,]+', ' ', 'g'), ' '), '') AS street,
        nullif(replace(lower(postcode), ' ', ''), '') AS code,
        CASE property_type WHEN 'flat' THEN 'flats' WHEN 'house' THEN 'houses' END AS dataset
    FROM trimmed_rows
),
qualifying AS (
    SELECT * FROM typed_rows WHERE total_floor_area_known IS NOT NULL AND area >= 80
),
survivors AS (
    SELECT * FROM qualifying
    QUALIFY row_number() OVER (PARTITION BY file_id, uprn ORDER BY row_id) = 1
),
homes AS (
    SELECT * FROM survivors WHERE dataset IS NOT NULL
),
newest_homes AS (
    SELECT * FROM homes WHERE uprn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uprn ORDER BY delivered_at DESC, row_id) = 1
),
newest_published AS (
    SELECT * FROM published_homes WHERE uprn IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uprn ORDER BY written_at DESC, total_floor_area DESC, dataset
    ) = 1
),
data_files AS (
    SELECT *,
        segments[2] AS table_name,
        segments[3:-2] AS folders,
        [e FOR e IN footer_columns IF e.column_name IS NOT NULL AND e.data_type IS NOT NULL]
            AS entries
    FROM (SELECT *, string_split(object_key, '/') AS segments FROM output_files)
    WHERE footer_columns IS NOT NULL AND len(segments) >= 3 AND segments[1] = 'output'
        AND len([s FOR s IN segments IF s[1] IN ('', '_', '.')]) = 0
),
discovered_columns AS (
    SELECT database_name, table_name, column_name,
        CASE
            WHEN bool_or(in_path) THEN 'string'
            WHEN count(DISTINCT data_type) = 1 THEN min(data_type)
        END AS data_type,
        bool_or(in_path) AS is_partition,
        count(DISTINCT output_id) AS file_count
    FROM (
        SELECT output_id, database_name, table_name,
            lower(e.column_name) AS column_name, e.data_type, false AS in_path
        FROM (SELECT *, unnest(entries) AS e FROM data_files)
        UNION ALL
        SELECT output_id, database_name, table_name, lower(split_part(f, '=', 1)), 'string', true
        FROM (SELECT *, unnest(folders) AS f FROM data_files)
        WHERE contains(f, '=')
    )
    GROUP BY ALL
)
