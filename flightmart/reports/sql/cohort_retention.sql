WITH cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, booking_ts)::INT AS months_since,
           count(DISTINCT client_id) AS n_clients, sum(amount)::BIGINT AS revenue
    FROM (
        SELECT *, date_trunc('month', min(booking_ts) OVER (PARTITION BY client_id))::DATE
                      AS cohort_month
        FROM bookings
        WHERE client_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT c.*, s.n_clients AS cohort_size, c.n_clients / s.n_clients AS retention
FROM cells c
JOIN cells s ON s.cohort_month = c.cohort_month AND s.months_since = 0
