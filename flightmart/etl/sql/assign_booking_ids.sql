SELECT message_id, booking_id AS submitted_id,
       (SELECT coalesce(max(booking_id), 0) FROM bookings)
           + row_number() OVER (ORDER BY booking_ts NULLS LAST, message_id) AS new_booking_id
FROM (SELECT DISTINCT * FROM booking_feed)
