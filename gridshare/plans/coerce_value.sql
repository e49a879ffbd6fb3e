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
)
SELECT page_id, position, value_text, value FROM typed
