SELECT id, period, respondent, respondent_name, fueltype, type_name, timezone,
       timezone_description, value, value_units, inserted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY period, respondent, fueltype ORDER BY id) AS rn
    FROM raw_generation
)
WHERE rn = 1
