WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period, respondent, fueltype ORDER BY id) AS rn
    FROM raw_generation
),
days AS (
    SELECT respondent, fueltype, CAST(period AS DATE) AS day, CAST(sum(value) AS BIGINT) AS value
    FROM ranked
    WHERE rn = 1 AND period IS NOT NULL AND respondent IS NOT NULL AND fueltype IS NOT NULL
    GROUP BY ALL
    HAVING sum(value) IS NOT NULL
),
compared AS (
    SELECT d.day, d.respondent, d.fueltype, d.value, list(p.value) AS past, median(p.value) AS usual
    FROM days d
    JOIN days p ON p.respondent = d.respondent AND p.fueltype = d.fueltype
        AND d.day - p.day BETWEEN 7 AND 364 AND (d.day - p.day) % 7 = 0
    GROUP BY ALL
    HAVING count(*) >= 5
),
spreads AS (
    SELECT * EXCLUDE (past), (SELECT median(abs(x - usual)) FROM (SELECT unnest(past) AS x)) AS spread
    FROM compared
)
SELECT day, respondent, fueltype, value, usual, spread
FROM spreads
WHERE abs(value - usual) > 5 * spread
