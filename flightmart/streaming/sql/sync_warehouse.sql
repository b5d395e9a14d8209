SELECT 'fact_booking' AS table_name, count(*) AS n_rows,
       coalesce(sum(amount), 0)::BIGINT AS amount_total
FROM judged_bookings WHERE len(failed_rules) = 0
UNION ALL
SELECT 'rejected_bookings', count(*), coalesce(sum(amount), 0)::BIGINT
FROM judged_bookings WHERE len(failed_rules) > 0
UNION ALL
SELECT 'dim_time', count(DISTINCT date_trunc('minute', ts)), NULL
FROM (SELECT unnest([booking_ts, departure_ts, arrival_ts]) AS ts
      FROM bookings JOIN flights USING (flight_id))
UNION ALL SELECT 'dim_airport', count(*), NULL FROM airports
UNION ALL SELECT 'dim_carrier', count(*), NULL FROM carriers
UNION ALL SELECT 'dim_cabin', count(*), NULL FROM cabins
UNION ALL SELECT 'dim_payment', count(*), NULL FROM payment_methods
UNION ALL SELECT 'dim_flight', count(*), NULL FROM flights
