-- The generated year together with the inherited rows.
SELECT * FROM generated_minutes
UNION ALL BY NAME
SELECT * FROM calendar_extras
