WITH banded AS (
    SELECT file_id, CASE
        WHEN area IS NULL OR NOT isfinite(area) THEN 'unusable'
        WHEN area >= 200 THEN 'huge'
        WHEN area >= 120 THEN 'large'
        WHEN area >= 80 THEN 'medium'
        WHEN area >= 40 THEN 'small'
        ELSE 'tiny'
    END AS band
    FROM typed_rows
),
overall AS (
    SELECT band, count(*) / sum(count(*)) OVER () AS overall_share FROM banded GROUP BY band
),
own AS (
    SELECT file_id, band, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS share
    FROM banded
    GROUP BY file_id, band
)
-- Both sets of shares sum to 1, so half of all gaps equals the gaps in one direction.
SELECT file_id, sum(n)::BIGINT AS row_count,
    coalesce(max(share) FILTER (band = 'unusable'), 0) AS unusable_share,
    coalesce(max(share) FILTER (band = 'huge'), 0) AS huge_share,
    sum(greatest(share - overall_share, 0)) AS drift
FROM own JOIN overall USING (band)
GROUP BY file_id
