WITH latest AS (
    SELECT * EXCLUDE (message_id, received_ts) FROM flight_feed
    WHERE flight_id IS NOT NULL AND duration IS NOT NULL AND distance IS NOT NULL
      AND seats IS NOT NULL AND departure_ts IS NOT NULL AND arrival_ts IS NOT NULL
      AND coalesce(cancelled, 0) IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY received_ts DESC, message_id DESC) = 1
), updated AS (
    FROM latest UNION ALL BY NAME FROM flights ANTI JOIN latest USING (flight_id)
), booked AS (
    SELECT flight_id, amount FROM facts
    UNION ALL
    SELECT flight_id, amount FROM new_bookings JOIN updated USING (flight_id)
    WHERE client_id IS NOT NULL AND amount BETWEEN -99999999 AND 99999999
      AND (pax BETWEEN 1 AND 10 AND pax_female BETWEEN 0 AND 10 AND pax_male BETWEEN 0 AND 10) IS NOT FALSE
      AND (cabin_id IS NULL OR cabin_id IN (SELECT cabin_id FROM cabins))
      AND (payment_id IS NULL OR payment_id IN (SELECT payment_id FROM payment_methods))
      AND (carrier_id IS NULL OR carrier_id IN (SELECT carrier_id FROM carriers))
      AND (origin_id IS NULL OR origin_id IN (SELECT airport_id FROM airports))
      AND (dest_id IS NULL OR dest_id IN (SELECT airport_id FROM airports))
)
SELECT flight_id, carrier_id, departure_ts, arrival_ts, origin_id, dest_id, seats, cancelled,
    count(*) AS n_facts, sum(amount)::BIGINT AS amount_total
FROM booked JOIN updated USING (flight_id)
GROUP BY ALL
