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
reports AS (
    SELECT period, respondent, fueltype, timezone, value, inserted_at AS seen, 0 AS source, id AS a, 0 AS b
    FROM raw_generation
    UNION ALL
    SELECT period, respondent, fueltype, timezone, value, fetched_at, 1, page_id, position FROM landed
),
last AS (
    SELECT *
    FROM reports
    WHERE period IS NOT NULL AND respondent IS NOT NULL AND fueltype IS NOT NULL
      AND timezone IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY period, respondent, fueltype, timezone, seen
                               ORDER BY source DESC, a DESC, b DESC) = 1
),
versions AS (
    SELECT *
    FROM last
    QUALIFY value IS DISTINCT FROM
            lag(value) OVER (PARTITION BY period, respondent, fueltype, timezone ORDER BY seen)
)
SELECT period, respondent, fueltype, timezone,
       CAST(row_number() OVER figure AS INTEGER) AS version, value, seen AS valid_from,
       lead(seen) OVER figure AS valid_to
FROM versions
WINDOW figure AS (PARTITION BY period, respondent, fueltype, timezone ORDER BY seen)
