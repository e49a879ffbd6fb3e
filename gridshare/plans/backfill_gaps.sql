WITH slices AS (
    SELECT run_id, respondents, fueltypes, CAST(m AS DATE) AS slice_start,
           least(CAST(last_day(m) AS DATE), as_of) AS slice_end, strftime(m, '%Y-%m') AS label
    FROM (
        SELECT run_id, as_of, respondents, fueltypes,
               unnest(generate_series(CAST(date_trunc('month', backfill_start) AS TIMESTAMP),
                                      CAST(as_of AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
        FROM load_runs
        WHERE kind = 'backfill' AND date_trunc('month', backfill_start) <= as_of
    )
)
SELECT run_id, slice_start, slice_end
FROM slices s
WHERE NOT EXISTS (
    SELECT 1 FROM raw_generation r
    WHERE CAST(r.period AS DATE) BETWEEN s.slice_start AND s.slice_end
      AND list_contains(s.respondents, r.respondent)
      AND list_contains(s.fueltypes, r.fueltype)
)
