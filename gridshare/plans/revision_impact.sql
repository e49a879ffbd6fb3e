-- Daily energy per fuel label when the first arrival of each logical key wins
-- against when the latest arrival wins, and the difference.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY period, respondent, fueltype ORDER BY id) AS first_rank,
           row_number() OVER (PARTITION BY period, respondent, fueltype ORDER BY id DESC) AS last_rank
    FROM raw_generation
), first_rule AS (
    SELECT CAST(period AS DATE) AS day, type_name, CAST(sum(value) AS BIGINT) AS first_value
    FROM ranked WHERE first_rank = 1 GROUP BY 1, 2
), latest_rule AS (
    SELECT CAST(period AS DATE) AS day, type_name, CAST(sum(value) AS BIGINT) AS latest_value
    FROM ranked WHERE last_rank = 1 GROUP BY 1, 2
)
SELECT coalesce(f.day, l.day) AS day,
       coalesce(f.type_name, l.type_name) AS type_name,
       f.first_value, l.latest_value, l.latest_value - f.first_value AS difference
FROM first_rule f
FULL OUTER JOIN latest_rule l
  ON f.day IS NOT DISTINCT FROM l.day AND f.type_name IS NOT DISTINCT FROM l.type_name
