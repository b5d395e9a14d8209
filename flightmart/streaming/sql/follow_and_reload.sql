WITH all_flights AS (
    SELECT *, false AS kept FROM flights
    UNION ALL SELECT DISTINCT *, true FROM flight_inserts ANTI JOIN flights USING (flight_id)
), all_bookings AS (
    SELECT *, false AS streamed FROM bookings
    UNION ALL SELECT DISTINCT *, true FROM booking_inserts ANTI JOIN bookings USING (booking_id)
), all_airports AS (
    SELECT airport_id FROM airports UNION SELECT airport_id FROM lookup_inserts
    WHERE table_name = 'airports' AND city IS NOT NULL AND state IS NOT NULL
), all_carriers AS (
    SELECT carrier_id FROM carriers UNION SELECT carrier_id FROM lookup_inserts
    WHERE table_name = 'carriers' AND carrier_name IS NOT NULL
), all_cabins AS (
    SELECT cabin_id FROM cabins UNION SELECT cabin_id FROM lookup_inserts
    WHERE table_name = 'cabins' AND cabin_name IS NOT NULL
), all_methods AS (
    SELECT payment_id FROM payment_methods UNION SELECT payment_id FROM lookup_inserts
    WHERE table_name = 'payment_methods' AND payment_name IS NOT NULL
), flown AS (
    SELECT flight_id, carrier_id, departure_ts, count(*) AS n, sum(amount) AS total
    FROM all_bookings JOIN all_flights USING (flight_id)
    WHERE client_id IS NOT NULL
      AND pax BETWEEN 1 AND 10 AND pax_female BETWEEN 0 AND 10 AND pax_male BETWEEN 0 AND 10
      AND (NOT (kept OR streamed) OR (
          (cabin_id IS NULL OR cabin_id IN (FROM all_cabins))
          AND (payment_id IS NULL OR payment_id IN (FROM all_methods))
          AND (carrier_id IS NULL OR carrier_id IN (FROM all_carriers))
          AND (origin_id IS NULL OR origin_id IN (FROM all_airports))
          AND (dest_id IS NULL OR dest_id IN (FROM all_airports))
      ))
    GROUP BY ALL
)
SELECT flight_id, cancelled, kept, flown.carrier_id, flown.departure_ts,
    coalesce(n, 0) AS n_facts, coalesce(total, 0)::BIGINT AS amount_total
FROM all_flights LEFT JOIN flown USING (flight_id)
