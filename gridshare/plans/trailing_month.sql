SELECT run_id, CAST(as_of - INTERVAL 1 MONTH AS DATE) AS range_start, as_of AS range_end,
       strftime(as_of - INTERVAL 1 MONTH, '%Y-%m-%d') AS start_text,
       strftime(as_of, '%Y-%m-%d') AS end_text
FROM load_runs
WHERE kind = 'incremental'
