WITH lost_flights AS (
    SELECT request_id, flight_id FROM delete_requests JOIN flights USING (flight_id)
    UNION
    SELECT request_id, f.flight_id
    FROM delete_requests JOIN carriers USING (carrier_id) JOIN flights f USING (carrier_id)
    UNION
    SELECT request_id, f.flight_id
    FROM delete_requests JOIN airports USING (airport_id)
    JOIN flights f ON airport_id IN (origin_id, dest_id)
),
lost_bookings AS (
    SELECT request_id, booking_id, amount FROM lost_flights JOIN bookings USING (flight_id)
    UNION
    SELECT request_id, booking_id, amount
    FROM delete_requests JOIN travelers USING (client_id) JOIN bookings USING (client_id)
    UNION
    SELECT request_id, booking_id, amount
    FROM delete_requests JOIN cabins USING (cabin_id) JOIN bookings USING (cabin_id)
    UNION
    SELECT request_id, booking_id, amount
    FROM delete_requests JOIN payment_methods USING (payment_id) JOIN bookings USING (payment_id)
)
SELECT request_id,
       (SELECT count(*) FROM lost_flights f WHERE f.request_id = r.request_id) AS n_flights,
       count(booking_id) AS n_bookings, coalesce(sum(amount), 0)::BIGINT AS amount_lost
FROM delete_requests r
LEFT JOIN lost_bookings USING (request_id)
GROUP BY r.request_id
