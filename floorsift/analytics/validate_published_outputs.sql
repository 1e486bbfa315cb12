WITH judged AS (
    SELECT dataset,
        total_floor_area < 80 AS area_minimum,
        NOT isfinite(total_floor_area) AS area_finite,
        coalesce(total_floor_area_known NOT IN (0, 1), true) AS flag_valid,
        uprn IS NULL AS uprn_present,
        count(uprn) OVER (PARTITION BY uprn, dataset) > 1 AS uprn_unique,
        count(uprn) OVER (PARTITION BY uprn) > count(uprn) OVER (PARTITION BY uprn, dataset)
            AS one_dataset
    FROM published_homes
)
SELECT dataset, rule_name, count(*) AS checked_rows, count(*) FILTER (broken) AS failed_rows,
    NOT bool_or(broken) AS passed
FROM judged UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE dataset)))
GROUP BY dataset, rule_name
