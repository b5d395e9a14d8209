SELECT carrier_id, origin_id, dest_id, count(*) AS n_flights, sum(seats)::BIGINT AS seats_total,
       coalesce(sum(pax), 0)::BIGINT AS pax_total, coalesce(sum(amount), 0)::BIGINT AS revenue,
       pax_total / nullif(seats_total, 0) AS load_factor,
       revenue / nullif(sum(seats::BIGINT * distance), 0) AS revenue_per_seat_mile
FROM flights
LEFT JOIN (SELECT flight_id, sum(pax) AS pax, sum(amount) AS amount FROM bookings GROUP BY ALL)
    USING (flight_id)
WHERE cancelled IS DISTINCT FROM 1
GROUP BY carrier_id, origin_id, dest_id
