WITH fields AS (
    SELECT line_id, string_split(line_text, ',') AS f
    FROM csv_lines
    WHERE table_name = 'flights' AND line_no <> 1
)
SELECT f[1]::BIGINT AS flight_id, nullif(f[2], '') AS carrier_id, nullif(f[3], '') AS aircraft_id,
       f[4]::INT AS duration, f[5]::INT AS distance, f[6]::INT AS seats,
       nullif(f[7], '')::INT AS cancelled, f[8]::TIMESTAMP AS departure_ts,
       f[9]::TIMESTAMP AS arrival_ts, nullif(f[10], '') AS origin_id, nullif(f[11], '') AS dest_id,
       line_id
FROM fields
WHERE len(f) = 11
  AND regexp_full_match(f[1], '-?[0-9]{1,18}')
  AND length(f[2]) <= 3 AND length(f[3]) <= 7 AND length(f[10]) <= 4 AND length(f[11]) <= 4
  AND regexp_full_match(f[4], '-?[0-9]{1,4}')
  AND regexp_full_match(f[5], '-?[0-9]{1,4}')
  AND regexp_full_match(f[6], '-?[0-9]{1,4}')
  AND f[7] IN ('', '0', '1')
  AND strftime(try_strptime(f[8], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[8]
  AND strftime(try_strptime(f[9], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[9]
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY line_id) = 1
