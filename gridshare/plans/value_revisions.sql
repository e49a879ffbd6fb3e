SELECT period, respondent, fueltype,
       first(value ORDER BY id) AS first_value, min(value) AS min_value, max(value) AS max_value,
       CAST(count(DISTINCT value) AS INTEGER) AS versions
FROM raw_generation
GROUP BY period, respondent, fueltype
HAVING count(DISTINCT value) >= 2
