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
)
SELECT page_id, run_id, http_status, outcome, records, deliveries FROM audited
