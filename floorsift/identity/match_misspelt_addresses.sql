-- DuckDB counts edits in bytes, so each character is first given a one-byte stand-in.
WITH located AS (
    SELECT row_id, uprn, is_real, code, street,
        [w FOR w IN string_split(street, ' ') IF regexp_matches(w, '\d')] AS numbers
    FROM typed_rows
    WHERE street IS NOT NULL AND code IS NOT NULL
),
compared AS (
    SELECT s.row_id, d.uprn, levenshtein(
        translate(s.street, alphabet, stand_ins), translate(d.street, alphabet, stand_ins)
    ) AS edits
    FROM located AS s JOIN located AS d USING (code, numbers),
    LATERAL (
        SELECT array_to_string(list_distinct(string_split(s.street || d.street, '')), '') AS alphabet,
            array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], '') AS stand_ins
    )
    WHERE NOT s.is_real AND d.is_real
    QUALIFY edits = min(edits) OVER (PARTITION BY s.row_id)
)
SELECT row_id, min(uprn) AS suggested_uprn, edits::INTEGER AS edits,
    count(DISTINCT uprn) AS candidate_count
FROM compared
WHERE edits IN (1, 2)
GROUP BY row_id, edits
