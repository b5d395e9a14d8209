SELECT flight_id, carrier_id, origin_id, dest_id, departure_ts, seats, cancelled
FROM flights
ANTI JOIN bookings USING (flight_id)
