WITH findings AS (
    SELECT flight_id, 'arrival_not_after_departure' AS finding
    FROM flights WHERE arrival_ts <= departure_ts
    UNION ALL
    SELECT flight_id, 'duration_differs_from_times'
    FROM flights
    WHERE arrival_ts > departure_ts
      AND abs((epoch_us(arrival_ts) - epoch_us(departure_ts)) // 60000000 - duration) > 30
    UNION ALL SELECT flight_id, 'origin_is_destination' FROM flights WHERE origin_id = dest_id
    UNION ALL SELECT flight_id, 'no_seats' FROM flights WHERE seats <= 0
    UNION ALL SELECT flight_id, 'no_distance' FROM flights WHERE distance <= 0
)
SELECT flight_id, finding, coalesce(sum(pax), 0)::BIGINT AS booked_pax,
       coalesce(sum(amount), 0)::BIGINT AS booked_amount
FROM findings
LEFT JOIN bookings USING (flight_id)
GROUP BY ALL
