WITH latest AS (
    SELECT * FROM flight_feed
    WHERE departure_ts IS NOT NULL AND arrival_ts IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY flight_id ORDER BY received_ts DESC, message_id DESC) = 1
)
SELECT booking_id, flight_id, n.carrier_id, n.departure_ts, n.arrival_ts, n.origin_id, n.dest_id
FROM facts o
JOIN latest n USING (flight_id)
WHERE n.carrier_id IS DISTINCT FROM o.carrier_id
   OR n.departure_ts <> o.departure_ts
   OR n.arrival_ts <> o.arrival_ts
   OR n.origin_id IS DISTINCT FROM o.origin_id
   OR n.dest_id IS DISTINCT FROM o.dest_id
