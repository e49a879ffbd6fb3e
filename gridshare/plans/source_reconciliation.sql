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
sides AS (
    SELECT respondent, CAST(period AS DATE) AS day, fueltype, value, true AS landed FROM landed
    UNION ALL
    SELECT respondent, CAST(period AS DATE), fueltype, value, false FROM raw_generation
),
keys AS (
    SELECT respondent, day, fueltype, bool_or(landed) AS landed, bool_or(NOT landed) AS stored,
           list_has_any(list(DISTINCT coalesce(CAST(value AS VARCHAR), 'none')) FILTER (landed),
                        list(DISTINCT coalesce(CAST(value AS VARCHAR), 'none')) FILTER (NOT landed))
               AS agree
    FROM sides
    WHERE respondent IS NOT NULL AND day IS NOT NULL AND fueltype IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT respondent, day, count(*) FILTER (NOT stored) AS missing,
           count(*) FILTER (NOT landed) AS extra,
           count(*) FILTER (landed AND stored AND NOT agree) AS differing
    FROM keys
    GROUP BY ALL
    HAVING bool_or(landed) AND missing + extra + differing > 0
),
runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY respondent ORDER BY day) AS INTEGER) AS run
    FROM days
)
SELECT respondent, min(day) AS range_start, max(day) AS range_end,
       CAST(sum(missing) AS BIGINT) AS missing_keys, CAST(sum(extra) AS BIGINT) AS extra_keys,
       CAST(sum(differing) AS BIGINT) AS differing_keys
FROM runs
GROUP BY respondent, run
