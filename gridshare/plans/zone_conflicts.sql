SELECT period, respondent, fueltype,
       CAST(count(DISTINCT timezone_description) AS INTEGER) AS zones, count(*) AS rows
FROM raw_generation
GROUP BY period, respondent, fueltype
HAVING count(DISTINCT timezone_description) >= 2
