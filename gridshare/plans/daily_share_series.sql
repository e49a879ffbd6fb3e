WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period, respondent, fueltype ORDER BY id) AS rn
    FROM raw_generation
),
stg AS (
    SELECT concat_ws('_', coalesce(strftime(period, '%d_%m_%Y'), ''), coalesce(respondent, ''),
                     coalesce(fueltype, ''), coalesce(replace(timezone_description, ' ', ''), '')) AS id,
           period AS date_time, respondent, respondent_name, fueltype, type_name, timezone,
           timezone_description, value AS amt_energy, value_units,
           timezone('America/Chicago', timezone('UTC', period)) AS inserted_at_local
    FROM ranked
    WHERE rn = 1
),
sums AS (
    SELECT CAST(date_time AS DATE) AS day, type_name, CAST(sum(amt_energy) AS BIGINT) AS v
    FROM stg
    GROUP BY 1, 2
),
totals AS (
    SELECT *, CAST(sum(v) OVER (PARTITION BY day) AS BIGINT) AS t FROM sums
),
ds AS (
    SELECT day, type_name, v AS fueltype_daily_value, t AS daily_total,
           CAST(v AS DOUBLE) / CAST(nullif(t, 0) AS DOUBLE) * 100.0 AS share_pct
    FROM totals
),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM ds),
r AS (
    SELECT request_id, labels, coalesce(start_day, b.lo) AS s, coalesce(end_day, b.hi) AS e
    FROM dashboard_requests, b
)
SELECT r.request_id, ds.day, ds.type_name, ds.fueltype_daily_value, ds.daily_total, ds.share_pct
FROM r
JOIN ds ON ds.day BETWEEN r.s AND r.e
WHERE r.labels IS NULL OR len(r.labels) = 0 OR list_contains(r.labels, ds.type_name)
