WITH states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM flights
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, received_ts), received_ts AS valid_from
    FROM flight_feed WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id, received_ts ORDER BY message_id DESC) = 1
), openings AS (
    SELECT *, (carrier_id, aircraft_id, duration, distance, seats, cancelled, departure_ts,
        arrival_ts, origin_id, dest_id) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY flight_id ORDER BY valid_from NULLS FIRST)
), versions AS (
    SELECT flight_id, (row_number() OVER in_order)::INT AS version, valid_from,
        lead(valid_from) OVER in_order AS valid_to, carrier_id, aircraft_id, duration, distance,
        seats, cancelled, departure_ts, arrival_ts, origin_id, dest_id
    FROM openings
    WINDOW in_order AS (PARTITION BY flight_id ORDER BY valid_from NULLS FIRST)
)
SELECT v.*, count(b.message_id) AS n_bookings, coalesce(sum(b.amount), 0)::BIGINT AS amount_total
FROM versions v
LEFT JOIN (SELECT DISTINCT * FROM booking_feed) b
    ON b.flight_id = v.flight_id AND b.received_ts >= coalesce(valid_from, '-infinity')
    AND b.received_ts < coalesce(valid_to, 'infinity')
GROUP BY ALL
