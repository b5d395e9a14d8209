SELECT client_id, booking_ts, departure_ts, arrival_ts, origin_id, dest_id, carrier_id, flight_id,
       cabin_id, payment_id, count(*) AS n_rows,
       bool_or(origin_id IS NULL OR dest_id IS NULL OR carrier_id IS NULL OR cabin_id IS NULL
               OR payment_id IS NULL) AS has_null,
       min(booking_id) AS first_booking_id
FROM facts
GROUP BY ALL
HAVING n_rows > 1 OR has_null
