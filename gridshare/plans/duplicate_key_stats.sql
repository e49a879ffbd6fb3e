WITH k AS (
    SELECT CAST(date_trunc('month', period) AS DATE) AS month, period, respondent, fueltype,
           count(*) AS c
    FROM raw_generation
    GROUP BY 1, 2, 3, 4
)
SELECT month, CAST(sum(c) AS BIGINT) AS raw_rows, count(*) AS distinct_keys, max(c) AS max_copies
FROM k
GROUP BY month
