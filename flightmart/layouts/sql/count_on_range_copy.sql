SELECT count(*) AS n_january, count(*) FILTER (carrier_id = 'HA') AS n_january_ha
FROM facts
WHERE departure_ts BETWEEN '2015-01-01' AND '2015-01-31'
