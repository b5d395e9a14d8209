WITH stored AS (
    SELECT 'airports' AS table_name, airport_id AS code, city AS name, state FROM airports
    UNION ALL SELECT 'carriers', carrier_id, carrier_name, NULL FROM carriers
),
valid AS (
    SELECT table_name, f[1] AS code, f[2] AS name, f[3] AS state, line_id
    FROM (SELECT *, string_split(line_text, ',') AS f FROM csv_lines WHERE line_no <> 1)
    WHERE table_name = 'airports' AND regexp_full_match(line_text, '[^,]{1,4},[^,]{1,60},[^,]{1,5}')
       OR table_name = 'carriers' AND regexp_full_match(line_text, '[^,]{1,3},[^,]{1,50}')
)
SELECT * FROM (SELECT *, NULL::BIGINT AS line_id FROM stored UNION ALL SELECT * FROM valid)
QUALIFY row_number() OVER (PARTITION BY table_name, code ORDER BY line_id NULLS FIRST) = 1
