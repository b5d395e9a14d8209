WITH pool AS (
    SELECT 'bookings' AS table_name, booking_id AS key_value, message_id FROM booking_feed
    UNION SELECT 'bookings', booking_id, NULL FROM bookings
    UNION SELECT 'flights', flight_id, message_id FROM flight_feed
    UNION SELECT 'flights', flight_id, NULL FROM flights
)
SELECT table_name, key_value, count(*) - count(message_id) AS n_stored,
       count(message_id) AS n_messages, min(message_id) AS first_message_id,
       max(message_id) AS last_message_id
FROM pool
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
