WITH gaps AS (
    SELECT *, lag(booking_ts) OVER (PARTITION BY client_id ORDER BY booking_ts) AS previous_ts
    FROM bookings
    WHERE client_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (booking_ts > previous_ts + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY client_id ORDER BY booking_ts) AS session_no
    FROM gaps
)
SELECT client_id, min(booking_ts) AS session_start, max(booking_ts) AS session_end,
       count(*) AS n_bookings, sum(amount)::BIGINT AS amount_total
FROM numbered
GROUP BY client_id, session_no
