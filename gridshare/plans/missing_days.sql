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
d AS (
    SELECT DISTINCT respondent, fueltype, CAST(date_time AS DATE) AS day
    FROM stg
    WHERE date_time IS NOT NULL AND respondent IS NOT NULL AND fueltype IS NOT NULL
),
n AS (
    SELECT *, lead(day) OVER (PARTITION BY respondent, fueltype ORDER BY day) AS nx FROM d
)
SELECT respondent, fueltype, CAST(day + 1 AS DATE) AS gap_start, CAST(nx - 1 AS DATE) AS gap_end,
       CAST(nx - day - 1 AS INTEGER) AS days
FROM n
WHERE nx - day > 1
