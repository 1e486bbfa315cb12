WITH votes AS (
    SELECT street, code, uprn, count(*) AS n FROM typed_rows WHERE is_real GROUP BY ALL
)
SELECT r.row_id, first(v.uprn ORDER BY n DESC, v.uprn) AS recovered_uprn,
    coalesce(max(n), 0) AS support, count(n) AS candidate_count
FROM typed_rows AS r LEFT JOIN votes AS v USING (street, code)
WHERE NOT r.is_real
GROUP BY r.row_id
