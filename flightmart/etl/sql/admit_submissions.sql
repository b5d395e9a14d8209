WITH offered_flights AS (
    SELECT *, NULL::BIGINT AS message_id FROM flights
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_ts) FROM flight_feed
    WHERE flight_id NOT IN (SELECT flight_id FROM flights)
      AND departure_ts IS NOT NULL AND arrival_ts IS NOT NULL AND duration BETWEEN -9999 AND 9999
      AND distance BETWEEN -9999 AND 9999 AND seats BETWEEN -9999 AND 9999
      AND coalesce(cancelled, 0) IN (0, 1) AND coalesce(length(aircraft_id), 0) <= 7
), bookable AS (
    SELECT * EXCLUDE (message_id) FROM offered_flights
    WHERE (carrier_id IS NULL OR carrier_id IN (SELECT carrier_id FROM carriers))
      AND (origin_id IS NULL OR origin_id IN (SELECT airport_id FROM airports))
      AND (dest_id IS NULL OR dest_id IN (SELECT airport_id FROM airports))
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY message_id) = 1
), valid AS (
    SELECT DISTINCT * FROM booking_feed JOIN bookable USING (flight_id)
    WHERE booking_ts IS NOT NULL AND amount BETWEEN 0 AND 99999999
      AND pax BETWEEN 1 AND 10 AND pax_female BETWEEN 0 AND 10 AND pax_male BETWEEN 0 AND 10
      AND client_id IN (SELECT client_id FROM travelers)
      AND (cabin_id IS NULL OR cabin_id IN (SELECT cabin_id FROM cabins))
      AND (payment_id IS NULL OR payment_id IN (SELECT payment_id FROM payment_methods))
      AND (booking_id IS NULL OR booking_id NOT IN (SELECT booking_id FROM bookings))
), taken AS (
    SELECT booking_id FROM bookings UNION ALL SELECT booking_id FROM booking_feed
)
SELECT message_id,
    coalesce(valid.booking_id, (SELECT coalesce(max(booking_id), 0) FROM taken)
        + row_number() OVER (PARTITION BY valid.booking_id ORDER BY booking_ts, message_id)
    ) AS booking_id,
    pax, pax_female, pax_male, amount, client_id, booking_ts, departure_ts, arrival_ts, origin_id,
    dest_id, carrier_id, flight_id, cabin_id, payment_id
FROM valid
QUALIFY valid.booking_id IS NULL
    OR row_number() OVER (PARTITION BY valid.booking_id ORDER BY message_id) = 1
