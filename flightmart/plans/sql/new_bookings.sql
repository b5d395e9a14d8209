-- The first message of each submitted booking that is not stored yet.
SELECT * EXCLUDE (message_id, received_ts)
FROM booking_feed
WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM bookings)
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY message_id) = 1
