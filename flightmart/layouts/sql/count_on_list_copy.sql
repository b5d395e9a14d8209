SELECT count(*) AS n_ha,
       count(*) FILTER (departure_ts BETWEEN '2015-01-01' AND '2015-01-31') AS n_ha_january
FROM facts
WHERE carrier_id = 'HA'
