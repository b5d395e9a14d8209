SELECT date_trunc('month', booking_ts)::DATE AS booking_month,
       CASE WHEN f.flight_id IS NULL THEN 'no_flight'
            WHEN booking_id NOT IN (SELECT booking_id FROM facts) THEN 'rejected'
            WHEN year(booking_ts) <> 2015 OR year(departure_ts) <> 2015 OR year(arrival_ts) <> 2015
            THEN 'outside_calendar'
            WHEN microsecond(booking_ts) + microsecond(departure_ts) + microsecond(arrival_ts) > 0
            THEN 'off_minute'
            ELSE 'reportable' END AS outcome,
       count(*) AS n_bookings, sum(amount)::BIGINT AS amount_total, sum(pax)::BIGINT AS pax_total
FROM bookings b
LEFT JOIN flights f ON f.flight_id = b.flight_id
GROUP BY 1, 2
