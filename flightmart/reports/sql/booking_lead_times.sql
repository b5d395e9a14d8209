SELECT carrier_id, cabin_id, count(*) AS n_bookings, count(*) - count(minutes) AS n_after_departure,
       quantile_disc(minutes, 0.5) AS median_minutes, quantile_disc(minutes, 0.9) AS p90_minutes,
       max(minutes) AS max_minutes
FROM (
    SELECT *, CASE WHEN booking_ts <= departure_ts
                   THEN (epoch_us(departure_ts) - epoch_us(booking_ts)) // 60000000 END AS minutes
    FROM bookings
    JOIN flights USING (flight_id)
)
GROUP BY ALL
