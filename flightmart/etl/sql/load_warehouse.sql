WITH rejected AS (
    SELECT * FROM bookings SEMI JOIN flights USING (flight_id) ANTI JOIN facts USING (booking_id)
)
SELECT 'fact_booking' AS table_name, count(*) AS n_rows,
       coalesce(sum(amount), 0)::BIGINT AS amount_total, coalesce(sum(pax), 0)::BIGINT AS pax_total
FROM facts
UNION ALL
SELECT 'rejected_bookings', count(*),
       coalesce(sum(amount), 0)::BIGINT, coalesce(sum(pax), 0)::BIGINT
FROM rejected
UNION ALL SELECT 'dim_airport', count(*), NULL, NULL FROM airports
UNION ALL SELECT 'dim_carrier', count(*), NULL, NULL FROM carriers
UNION ALL SELECT 'dim_cabin', count(*), NULL, NULL FROM cabins
UNION ALL SELECT 'dim_payment', count(*), NULL, NULL FROM payment_methods
UNION ALL SELECT 'dim_flight', count(*), NULL, NULL FROM flights
UNION ALL SELECT 'dim_time', count(*), NULL, NULL FROM generated_minutes
