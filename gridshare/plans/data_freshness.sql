SELECT respondent, max(period) AS latest_period, max(inserted_at) AS latest_insert,
       count(*) AS rows
FROM raw_generation
GROUP BY respondent
