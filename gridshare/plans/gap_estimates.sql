WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period, respondent, fueltype ORDER BY id) AS rn
    FROM raw_generation
),
days AS (
    SELECT respondent, fueltype, CAST(period AS DATE) AS day, sum(value) AS value
    FROM ranked
    WHERE rn = 1 AND period IS NOT NULL AND respondent IS NOT NULL AND fueltype IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT respondent, fueltype, min(day) AS lo, max(day) AS hi FROM days GROUP BY ALL
),
missing AS (
    SELECT respondent, fueltype, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
    FROM spans
    EXCEPT
    SELECT respondent, fueltype, day FROM days
),
known AS (SELECT * FROM days WHERE value IS NOT NULL),
sides AS (
    SELECT m.*, b.day AS before_day, b.value AS b, a.day AS after_day, a.value AS a
    FROM missing m
    ASOF LEFT JOIN known b
        ON b.respondent = m.respondent AND b.fueltype = m.fueltype AND m.day > b.day
    ASOF LEFT JOIN known a
        ON a.respondent = m.respondent AND a.fueltype = m.fueltype AND m.day < a.day
)
SELECT respondent, fueltype, day, before_day, after_day,
       CAST(b + (a - b) * (day - before_day) / CAST(after_day - before_day AS DOUBLE) AS DOUBLE)
           AS estimate
FROM sides
