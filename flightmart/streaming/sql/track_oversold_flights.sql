SELECT flight_id, seats, count(*) AS n_bookings, sum(pax)::BIGINT AS pax_total,
       (sum(pax) - seats)::BIGINT AS pax_over, max(booking_ts) AS last_booking_ts
FROM bookings
JOIN flights USING (flight_id)
WHERE cancelled IS DISTINCT FROM 1
GROUP BY flight_id, seats
HAVING sum(pax) > seats
