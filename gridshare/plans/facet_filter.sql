SELECT id, period, respondent, respondent_name, fueltype, type_name, timezone, timezone_description, value, value_units, inserted_at
FROM raw_generation
WHERE fueltype IN (SELECT code FROM facet_codes WHERE facet = 'fueltype' AND requested)
  AND respondent IN (SELECT code FROM facet_codes WHERE facet = 'respondent' AND requested)
