WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period, respondent, fueltype ORDER BY id) AS rn
    FROM raw_generation
),
stg AS (
    SELECT concat_ws('_', coalesce(strftime(period, '%d_%m_%Y'), ''), coalesce(respondent, ''),
                     coalesce(fueltype, ''), coalesce(replace(timezone_description, ' ', ''), '')) AS id,
           period AS date_time, respondent, respondent_name, fueltype, type_name, timezone,
           timezone_description, value AS amt_energy, value_units,
           timezone('America/Chicago', timezone('UTC', period)) AS inserted_at_local
    FROM ranked
    WHERE rn = 1
),
sums AS (
    SELECT CAST(date_time AS DATE) AS day, type_name, CAST(sum(amt_energy) AS BIGINT) AS v
    FROM stg
    GROUP BY 1, 2
),
totals AS (
    SELECT *, CAST(sum(v) OVER (PARTITION BY day) AS BIGINT) AS t FROM sums
),
ds AS (
    SELECT day, type_name, v AS fueltype_daily_value, t AS daily_total,
           CAST(v AS DOUBLE) / CAST(nullif(t, 0) AS DOUBLE) * 100.0 AS share_pct
    FROM totals
),
msums AS (
    SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, type_name,
           CAST(sum(amt_energy) AS BIGINT) AS v
    FROM stg
    GROUP BY 1, 2
),
mtotals AS (
    SELECT *, CAST(sum(v) OVER (PARTITION BY month) AS BIGINT) AS t FROM msums
),
ms AS (
    SELECT month, type_name, v AS fueltype_monthly_value, t AS monthly_total,
           CAST(v AS DOUBLE) / CAST(nullif(t, 0) AS DOUBLE) * 100.0 AS share_pct
    FROM mtotals
),
dd AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, type_name,
           CAST(sum(fueltype_daily_value) AS BIGINT) AS daily_sum
    FROM ds GROUP BY 1, 2
),
mm AS (
    SELECT month, type_name, fueltype_monthly_value AS monthly_value, true AS present FROM ms
)
SELECT CASE WHEN mm.present THEN mm.month ELSE dd.month END AS month,
       CASE WHEN mm.present THEN mm.type_name ELSE dd.type_name END AS type_name,
       mm.monthly_value, dd.daily_sum,
       mm.monthly_value IS NOT DISTINCT FROM dd.daily_sum AS equal
FROM mm
FULL OUTER JOIN dd
  ON mm.month IS NOT DISTINCT FROM dd.month AND mm.type_name IS NOT DISTINCT FROM dd.type_name
