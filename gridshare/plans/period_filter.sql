SELECT id, period, respondent, respondent_name, fueltype, type_name, timezone, timezone_description, value, value_units, inserted_at
FROM raw_generation
WHERE CAST(period AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
