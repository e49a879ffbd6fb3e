SELECT id AS raw_id,
       concat_ws('_', coalesce(strftime(period, '%d_%m_%Y'), ''), coalesce(respondent, ''),
                 coalesce(fueltype, ''), coalesce(replace(timezone_description, ' ', ''), '')) AS key_text
FROM raw_generation
