SELECT count(*) AS n_bookings
FROM facts
WHERE carrier_id = 'HA' AND departure_ts BETWEEN '2015-01-01' AND '2015-01-31'
