WITH all_flights AS (
    SELECT *, false AS late_flight FROM flights
    UNION ALL BY NAME
    SELECT DISTINCT *, true AS late_flight FROM flight_inserts ANTI JOIN flights USING (flight_id)
), all_bookings AS (
    SELECT *, false AS late_booking FROM bookings
    UNION ALL BY NAME
    SELECT DISTINCT *, true AS late_booking FROM booking_inserts ANTI JOIN bookings USING (booking_id)
), offered (table_name, member_key, streamed) AS (
    SELECT 'dim_flight', flight_id::VARCHAR, late_flight FROM all_flights
    UNION ALL SELECT 'dim_airport', airport_id, false FROM airports
    UNION ALL SELECT 'dim_carrier', carrier_id, false FROM carriers
    UNION ALL SELECT 'dim_cabin', cabin_id::VARCHAR, false FROM cabins
    UNION ALL SELECT 'dim_payment', payment_id::VARCHAR, false FROM payment_methods
    UNION ALL SELECT 'dim_airport', airport_id, true FROM lookup_inserts
    WHERE table_name = 'airports' AND city IS NOT NULL AND state IS NOT NULL
    UNION ALL SELECT 'dim_carrier', carrier_id, true FROM lookup_inserts
    WHERE table_name = 'carriers' AND carrier_name IS NOT NULL
    UNION ALL SELECT 'dim_cabin', cabin_id::VARCHAR, true FROM lookup_inserts
    WHERE table_name = 'cabins' AND cabin_name IS NOT NULL
    UNION ALL SELECT 'dim_payment', payment_id::VARCHAR, true FROM lookup_inserts
    WHERE table_name = 'payment_methods' AND payment_name IS NOT NULL
), members AS (
    SELECT table_name, member_key, bool_and(streamed) AS streamed
    FROM offered WHERE member_key IS NOT NULL GROUP BY ALL
), named AS (
    SELECT booking_id, amount, late_flight OR late_booking AS is_checked,
        unnest(['dim_flight', 'dim_airport', 'dim_airport', 'dim_carrier', 'dim_cabin', 'dim_payment'])
            AS table_name,
        unnest([flight_id::VARCHAR, origin_id, dest_id, carrier_id, cabin_id::VARCHAR,
            payment_id::VARCHAR]) AS member_key,
        unnest([true, false, true, true, true, true]) AS is_counted
    FROM all_bookings JOIN all_flights USING (flight_id)
    WHERE client_id IS NOT NULL
      AND pax BETWEEN 1 AND 10 AND pax_female BETWEEN 0 AND 10 AND pax_male BETWEEN 0 AND 10
), counted AS (
    FROM named WHERE is_counted AND booking_id NOT IN (
        SELECT booking_id FROM named ANTI JOIN members USING (table_name, member_key)
        WHERE is_checked AND member_key IS NOT NULL
    )
)
SELECT table_name, member_key, streamed, count(booking_id) AS n_facts,
    coalesce(sum(amount), 0)::BIGINT AS amount_total
FROM members LEFT JOIN counted USING (table_name, member_key)
GROUP BY ALL
