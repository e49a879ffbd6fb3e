WITH p AS (
    SELECT page_id, CAST(count(*) AS INTEGER) AS deliveries, any_value(run_id) AS run_id,
           any_value(slice_start) AS slice_start, any_value(slice_end) AS slice_end,
           any_value(fetched_at) AS fetched_at, any_value(http_status) AS http_status,
           any_value(body) AS body
    FROM feed_pages
    GROUP BY page_id
),
classified AS (
    SELECT *,
           CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'error_status'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body, '$.response.data') IS DISTINCT FROM 'ARRAY' THEN 'no_envelope'
                WHEN json_array_length(body, '$.response.data') = 0 THEN 'empty'
                ELSE 'ok' END AS outcome
    FROM p
),
audited AS (
    SELECT *, CAST(CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.response.data') ELSE 0 END
                   AS INTEGER) AS records
    FROM classified
),
recs AS (
    SELECT page_id, run_id, fetched_at, slice_start,
           CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS rec
    FROM (SELECT *, json_extract(body, '$.response.data[*]') AS arr FROM audited WHERE outcome = 'ok')
),
typed AS (
    SELECT page_id, run_id, fetched_at, slice_start, position,
           CAST(try_strptime(json_extract_string(rec, '$.period'), '%Y-%m-%d') AS TIMESTAMP) AS period,
           json_extract_string(rec, '$.respondent') AS respondent,
           json_extract_string(rec, '$."respondent-name"') AS respondent_name,
           json_extract_string(rec, '$.fueltype') AS fueltype,
           json_extract_string(rec, '$."type-name"') AS type_name,
           json_extract_string(rec, '$.timezone') AS timezone,
           json_extract_string(rec, '$."timezone-description"') AS timezone_description,
           json_extract_string(rec, '$.value') AS value_text,
           CASE WHEN regexp_extract(json_extract_string(rec, '$.value'), '^ *(-?[0-9]+) *$', 1) <> ''
                THEN TRY_CAST(regexp_extract(json_extract_string(rec, '$.value'), '^ *(-?[0-9]+) *$', 1)
                              AS INTEGER) END AS value,
           json_extract_string(rec, '$."value-units"') AS value_units,
           rec
    FROM recs
),
inc_recs AS (
    SELECT * FROM typed WHERE run_id IN (SELECT run_id FROM load_runs WHERE kind = 'incremental')
),
inc_time AS (
    SELECT max(fetched_at) AS load_time FROM p
    WHERE run_id IN (SELECT run_id FROM load_runs WHERE kind = 'incremental')
),
inc_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY period, respondent, fueltype
                                     ORDER BY fetched_at NULLS LAST, page_id, position) AS rn
        FROM inc_recs
        WHERE period IS NOT NULL AND respondent IS NOT NULL AND fueltype IS NOT NULL
    ) WHERE rn = 1
),
inc_new AS (
    SELECT fetched_at, page_id, position, period, respondent, respondent_name, fueltype, type_name, timezone, timezone_description, value, value_units FROM inc_first f
    WHERE NOT EXISTS (SELECT 1 FROM raw_generation s
                      WHERE s.period = f.period AND s.respondent = f.respondent
                        AND s.fueltype = f.fueltype)
    UNION ALL
    SELECT fetched_at, page_id, position, period, respondent, respondent_name, fueltype, type_name, timezone, timezone_description, value, value_units FROM inc_recs
    WHERE period IS NULL OR respondent IS NULL OR fueltype IS NULL
),
inc_rows AS (
    SELECT (SELECT max(id) FROM raw_generation)
           + row_number() OVER (ORDER BY fetched_at NULLS LAST, page_id, position) AS id,
           period, respondent, respondent_name, fueltype, type_name, timezone, timezone_description, value, value_units, (SELECT load_time FROM inc_time) AS inserted_at
    FROM inc_new
),
per_run AS (
    SELECT run_id, count(*) AS pages, CAST(sum(records) AS BIGINT) AS offered
    FROM audited GROUP BY run_id
),
written AS (
    SELECT t.run_id, count(*) AS n
    FROM inc_new n JOIN (SELECT DISTINCT page_id, run_id FROM typed) t ON n.page_id = t.page_id
    GROUP BY t.run_id
)
SELECT r.run_id, r.kind, coalesce(p.pages, 0) AS pages, coalesce(p.offered, 0) AS offered,
       CASE WHEN r.kind = 'incremental' THEN coalesce(w.n, 0) ELSE coalesce(p.offered, 0) END AS written
FROM load_runs r
LEFT JOIN per_run p ON p.run_id = r.run_id
LEFT JOIN written w ON w.run_id = r.run_id
