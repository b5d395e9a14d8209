SELECT booking_id, logged, flight_id, found IS NOT NULL AS has_flight,
    departure_ts, arrival_ts, origin_id, dest_id, carrier_id
FROM (
    SELECT booking_id, false AS logged, flight_id FROM bookings
    UNION ALL
    SELECT DISTINCT booking_id, true, flight_id FROM booking_inserts ANTI JOIN bookings USING (booking_id)
)
LEFT JOIN (SELECT *, true AS found FROM flights) USING (flight_id)
