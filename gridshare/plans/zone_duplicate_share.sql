-- Per reporting month and operator: logical keys, keys reported under two or
-- more distinct non-NULL zone descriptions, and their percentage.
WITH per_key AS (
    SELECT period, respondent, fueltype, count(DISTINCT timezone_description) AS zones
    FROM raw_generation
    GROUP BY period, respondent, fueltype
)
SELECT CAST(date_trunc('month', period) AS DATE) AS month, respondent,
       CAST(count(*) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE zones >= 2) AS BIGINT) AS multi_zone_keys,
       CAST(count(*) FILTER (WHERE zones >= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0
           AS share_pct
FROM per_key
GROUP BY 1, 2
