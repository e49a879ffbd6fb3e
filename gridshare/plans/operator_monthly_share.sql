-- Each operator's monthly energy over all fuels, from deduplicated rows, and
-- its percentage of the month's total over all operators.
WITH staging AS (
    SELECT period, respondent, value
    FROM (SELECT *, row_number() OVER (PARTITION BY period, respondent, fueltype ORDER BY id) AS rn
          FROM raw_generation) t
    WHERE rn = 1
), sums AS (
    SELECT CAST(date_trunc('month', period) AS DATE) AS month, respondent,
           CAST(sum(value) AS BIGINT) AS operator_value
    FROM staging
    GROUP BY 1, 2
), totals AS (
    SELECT *, CAST(sum(operator_value) OVER (PARTITION BY month) AS BIGINT) AS monthly_total
    FROM sums
)
SELECT month, respondent, operator_value, monthly_total,
       CAST(operator_value AS DOUBLE) / CAST(nullif(monthly_total, 0) AS DOUBLE) * 100.0
           AS share_pct
FROM totals
