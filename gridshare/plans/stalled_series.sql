-- Requested operator and fuel pairs of the newest successful load run, with
-- the latest stored reporting day of each and its lag behind the run's as-of
-- date; more than two days, or no stored day, counts as stalled.
WITH newest AS (
    SELECT run_id, as_of, respondents, fueltypes
    FROM load_runs
    WHERE status = 'success'
    ORDER BY as_of DESC, started_at DESC, run_id DESC
    LIMIT 1
), pairs AS (
    SELECT DISTINCT n.run_id, n.as_of, r.respondent, f.fueltype
    FROM newest n,
         unnest(n.respondents) AS r(respondent),
         unnest(n.fueltypes) AS f(fueltype)
), latest AS (
    SELECT respondent, fueltype, max(CAST(period AS DATE)) AS latest_day
    FROM raw_generation
    WHERE period IS NOT NULL
    GROUP BY 1, 2
)
SELECT p.run_id, p.respondent, p.fueltype, p.as_of, l.latest_day,
       CAST(date_diff('day', l.latest_day, p.as_of) AS INTEGER) AS lag_days,
       (l.latest_day IS NULL OR date_diff('day', l.latest_day, p.as_of) > 2) AS stalled
FROM pairs p
LEFT JOIN latest l
  ON l.respondent = p.respondent AND l.fueltype = p.fueltype
