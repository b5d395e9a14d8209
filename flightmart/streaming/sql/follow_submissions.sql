WITH offered AS (
    SELECT NULL::BIGINT AS message_id, * FROM flights
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_ts) FROM flight_feed ANTI JOIN flights USING (flight_id)
    WHERE flight_id IS NOT NULL AND departure_ts IS NOT NULL AND arrival_ts IS NOT NULL
      AND duration BETWEEN -9999 AND 9999 AND distance BETWEEN -9999 AND 9999
      AND seats BETWEEN -9999 AND 9999 AND coalesce(cancelled, 0) IN (0, 1)
      AND coalesce(length(aircraft_id), 0) <= 7
), bookable AS (
    SELECT flight_id, carrier_id, departure_ts FROM offered
    WHERE (carrier_id IS NULL OR carrier_id IN (SELECT carrier_id FROM carriers))
      AND (origin_id IS NULL OR origin_id IN (SELECT airport_id FROM airports))
      AND (dest_id IS NULL OR dest_id IN (SELECT airport_id FROM airports))
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY message_id) = 1
), winners AS (
    SELECT message_id, amount, carrier_id, departure_ts
    FROM booking_feed ANTI JOIN bookings USING (booking_id) JOIN bookable USING (flight_id)
    WHERE booking_id IS NOT NULL AND booking_ts IS NOT NULL AND amount BETWEEN 0 AND 99999999
      AND pax BETWEEN 1 AND 10 AND pax_female BETWEEN 0 AND 10 AND pax_male BETWEEN 0 AND 10
      AND client_id IN (SELECT client_id FROM travelers)
      AND (cabin_id IS NULL OR cabin_id IN (SELECT cabin_id FROM cabins))
      AND (payment_id IS NULL OR payment_id IN (SELECT payment_id FROM payment_methods))
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY message_id) = 1
)
SELECT message_id, booking_id, amount IS NOT NULL AS accepted, amount, carrier_id, departure_ts
FROM (SELECT DISTINCT message_id, booking_id FROM booking_feed) LEFT JOIN winners USING (message_id)
