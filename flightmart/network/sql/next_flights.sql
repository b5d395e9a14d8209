WITH flown AS (
    SELECT origin_id, dest_id, departure_ts, min(flight_id) AS flight_id
    FROM flights
    WHERE cancelled IS DISTINCT FROM 1
    GROUP BY ALL
)
SELECT c.flight_id,
       (SELECT coalesce(sum(pax), 0)::BIGINT FROM bookings b WHERE b.flight_id = c.flight_id)
           AS pax_stranded,
       n.flight_id AS next_flight_id,
       (epoch_us(n.departure_ts) - epoch_us(c.departure_ts)) // 60000000 AS wait_minutes
FROM (SELECT * FROM flights WHERE cancelled = 1) c
ASOF LEFT JOIN flown n
  ON n.origin_id = c.origin_id AND n.dest_id = c.dest_id AND c.departure_ts < n.departure_ts
