WITH read_again AS (
    SELECT row_id, file_id, total_floor_area AS raw_area,
        regexp_full_match(lower(raw_area), ' *\d+(\.\d+)? *(m2|m²|sqm) *') AS has_unit,
        regexp_full_match(raw_area, ' *\d+,\d\d? *') AS has_comma,
        CASE
            WHEN has_unit THEN regexp_extract(raw_area, '[\d.]+')::FLOAT
            WHEN has_comma THEN replace(raw_area, ',', '.')::FLOAT
            ELSE area
        END AS number
    FROM typed_rows
),
judged AS (
    SELECT *, CASE
        WHEN has_unit THEN 'unit_suffix'
        WHEN avg((number >= 300)::INTEGER) OVER file > 0.75
            THEN if(count_if(number >= 300) OVER file >= 3, 'square_feet', 'undecided')
        WHEN has_comma THEN 'decimal_comma'
    END AS repair
    FROM read_again
    WHERE isfinite(number) AND number > 0
    WINDOW file AS (PARTITION BY file_id)
)
SELECT row_id, file_id, raw_area, repair,
    CASE
        WHEN repair = 'square_feet' THEN (number::DOUBLE * 0.09290304)::FLOAT
        WHEN repair != 'undecided' THEN number
    END AS repaired_area
FROM judged
WHERE repair IS NOT NULL
