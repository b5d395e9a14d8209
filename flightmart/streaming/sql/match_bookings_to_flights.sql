WITH known AS (
    SELECT flight_id, 'stored' AS status, carrier_id, departure_ts, NULL::TIMESTAMP AS announced_ts
    FROM flights
    UNION ALL
    SELECT flight_id, 'announced', carrier_id, departure_ts, received_ts
    FROM flight_feed ANTI JOIN flights USING (flight_id)
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY received_ts, message_id) = 1
)
SELECT DISTINCT message_id, flight_id, coalesce(status, 'waiting') AS status, carrier_id,
       departure_ts,
       CASE WHEN announced_ts > received_ts
            THEN (epoch_us(announced_ts) - epoch_us(received_ts)) // 1000000
            WHEN status IS NOT NULL THEN 0 END AS wait_seconds
FROM booking_feed
LEFT JOIN known USING (flight_id)
