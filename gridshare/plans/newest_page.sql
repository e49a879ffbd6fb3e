SELECT position, id, period, respondent, respondent_name, fueltype, type_name, timezone, timezone_description, value, value_units, inserted_at
FROM (
    SELECT CAST(row_number() OVER (ORDER BY period DESC NULLS LAST, id) - 1 AS BIGINT) AS position, *
    FROM raw_generation
)
WHERE position < 5000
