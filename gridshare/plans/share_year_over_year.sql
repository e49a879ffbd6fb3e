-- Monthly share per fuel label beside the share of the same label in the
-- same calendar month a year earlier, from the monthly share mart.
WITH staging AS (
    SELECT period, type_name, value
    FROM (SELECT *, row_number() OVER (PARTITION BY period, respondent, fueltype ORDER BY id) AS rn
          FROM raw_generation) t
    WHERE rn = 1
), sums AS (
    SELECT CAST(date_trunc('month', period) AS DATE) AS month, type_name,
           CAST(sum(value) AS BIGINT) AS v
    FROM staging
    GROUP BY 1, 2
), monthly AS (
    SELECT month, type_name,
           CAST(v AS DOUBLE) / CAST(nullif(sum(v) OVER (PARTITION BY month), 0) AS DOUBLE) * 100.0
               AS share_pct
    FROM sums
)
SELECT m.month, m.type_name, m.share_pct, b.share_pct AS share_pct_year_before,
       m.share_pct - b.share_pct AS change_points
FROM monthly m
LEFT JOIN monthly b
  ON b.month = m.month - INTERVAL 12 MONTH AND b.type_name IS NOT DISTINCT FROM m.type_name
WHERE m.month IS NOT NULL
