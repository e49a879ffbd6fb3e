SELECT id AS raw_id, timezone('America/Chicago', timezone('UTC', period)) AS local
FROM raw_generation
