SELECT CAST(date_trunc('month', period) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(inserted_at AS DATE)
                              > CAST(CAST(period AS DATE) + INTERVAL 1 MONTH AS DATE)) AS late_rows
FROM raw_generation
WHERE period IS NOT NULL
GROUP BY 1
