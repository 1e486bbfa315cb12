WITH spelt AS (
    SELECT file_id, uprn, lpad(trim(uprn, ' '), 12, '0') AS canonical_uprn,
        count(*) OVER (PARTITION BY uprn) AS uses
    FROM property_rows
    WHERE regexp_full_match(uprn, ' *\d{1,12} *') AND regexp_matches(uprn, '[1-9]')
)
SELECT canonical_uprn, count(DISTINCT uprn) AS spelling_count, count(*) AS row_count,
    first(uprn ORDER BY uses DESC, uprn) AS commonest_spelling,
    count(DISTINCT (file_id, uprn)) - count(DISTINCT file_id) AS missed_duplicates
FROM spelt
GROUP BY canonical_uprn
HAVING spelling_count >= 2
