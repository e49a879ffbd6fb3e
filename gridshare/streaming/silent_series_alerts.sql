WITH p AS (
    SELECT page_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body
    FROM feed_pages
    WHERE http_status = 200 AND json_valid(body)
    GROUP BY page_id
),
recs AS (
    SELECT page_id, fetched_at, generate_subscripts(arr, 1) - 1 AS position, unnest(arr) AS rec
    FROM (SELECT *, json_extract(body, '$.response.data[*]') AS arr FROM p)
),
landed AS (
    SELECT page_id, fetched_at, position,
           CAST(try_strptime(json_extract_string(rec, '$.period'), '%Y-%m-%d') AS TIMESTAMP) AS period,
           json_extract_string(rec, '$.respondent') AS respondent,
           json_extract_string(rec, '$.fueltype') AS fueltype,
           json_extract_string(rec, '$.timezone') AS timezone,
           CASE WHEN regexp_extract(json_extract_string(rec, '$.value'), '^ *(-?[0-9]+) *$', 1) <> ''
                THEN TRY_CAST(regexp_extract(json_extract_string(rec, '$.value'), '^ *(-?[0-9]+) *$', 1)
                              AS INTEGER) END AS value
    FROM recs
),
watched AS (
    SELECT r.code AS respondent, f.code AS fueltype
    FROM facet_codes r, facet_codes f
    WHERE r.facet = 'respondent' AND f.facet = 'fueltype' AND r.requested AND f.requested
),
bounds AS (SELECT min(fetched_at) AS first, max(fetched_at) AS now FROM feed_pages),
heard AS (
    SELECT respondent, fueltype, fetched_at AS heard_at FROM landed SEMI JOIN watched USING (respondent, fueltype)
    UNION
    SELECT respondent, fueltype, first FROM watched, bounds
),
following AS (
    SELECT *, lead(heard_at) OVER (PARTITION BY respondent, fueltype ORDER BY heard_at) AS resumed_at
    FROM heard
)
SELECT respondent, fueltype, heard_at AS silent_since, heard_at + INTERVAL 7 DAY AS alert_at, resumed_at
FROM following, bounds
WHERE coalesce(resumed_at, now) > heard_at + INTERVAL 7 DAY
