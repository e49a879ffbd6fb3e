WITH m AS (
    SELECT CAST(date_trunc('month', period) AS DATE) AS month, * FROM raw_generation
)
SELECT month, 'period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE period IS NULL) AS nulls
FROM m GROUP BY month
UNION ALL
SELECT month, 'respondent' AS column_name, count(*) AS rows, count(*) FILTER (WHERE respondent IS NULL) AS nulls
FROM m GROUP BY month
UNION ALL
SELECT month, 'respondent_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE respondent_name IS NULL) AS nulls
FROM m GROUP BY month
UNION ALL
SELECT month, 'fueltype' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fueltype IS NULL) AS nulls
FROM m GROUP BY month
UNION ALL
SELECT month, 'type_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE type_name IS NULL) AS nulls
FROM m GROUP BY month
UNION ALL
SELECT month, 'timezone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE timezone IS NULL) AS nulls
FROM m GROUP BY month
UNION ALL
SELECT month, 'timezone_description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE timezone_description IS NULL) AS nulls
FROM m GROUP BY month
UNION ALL
SELECT month, 'value' AS column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls
FROM m GROUP BY month
UNION ALL
SELECT month, 'value_units' AS column_name, count(*) AS rows, count(*) FILTER (WHERE value_units IS NULL) AS nulls
FROM m GROUP BY month
UNION ALL
SELECT month, 'inserted_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE inserted_at IS NULL) AS nulls
FROM m GROUP BY month
