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
)
SELECT CAST(date_time AS DATE) AS day, type_name, CAST(sum(amt_energy) AS BIGINT) AS value
FROM stg
GROUP BY 1, 2
