WITH p AS (
    SELECT fueltype, type_name, count(*) AS rows FROM raw_generation GROUP BY 1, 2
),
cl AS (
    SELECT fueltype, count(DISTINCT type_name) AS n
    FROM raw_generation WHERE fueltype IS NOT NULL GROUP BY 1
),
lc AS (
    SELECT type_name, count(DISTINCT fueltype) AS n
    FROM raw_generation WHERE type_name IS NOT NULL GROUP BY 1
)
SELECT p.fueltype, p.type_name, p.rows, CAST(coalesce(cl.n, 0) AS INTEGER) AS code_labels,
       CAST(coalesce(lc.n, 0) AS INTEGER) AS label_codes
FROM p
LEFT JOIN cl ON p.fueltype = cl.fueltype
LEFT JOIN lc ON p.type_name = lc.type_name
