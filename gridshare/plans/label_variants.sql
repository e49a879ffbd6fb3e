-- Label spellings that collapse to one label once trimmed of spaces and
-- lower-cased, when that label has at least two spellings.
WITH spellings AS (
    SELECT lower(trim(type_name, ' ')) AS normalized,
           type_name AS spelling,
           count(*) AS rows
    FROM raw_generation
    WHERE type_name IS NOT NULL
    GROUP BY 1, 2
), counted AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY normalized) AS INTEGER) AS variants
    FROM spellings
)
SELECT normalized, spelling, CAST(rows AS BIGINT) AS rows, variants
FROM counted
WHERE variants >= 2
