SELECT booking_id, client_id, row_number() OVER history AS booking_no,
       (sum(amount) OVER history)::BIGINT AS amount_to_date,
       (sum(pax) OVER history)::BIGINT AS pax_to_date,
       amount - lag(amount, 1, amount) OVER history AS amount_delta
FROM bookings
WHERE client_id IS NOT NULL
WINDOW history AS (PARTITION BY client_id ORDER BY booking_ts, booking_id)
