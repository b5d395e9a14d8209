WITH weeks AS (
    SELECT carrier_id, booking_ts, sum(amount)::BIGINT AS revenue,
           sum(revenue) OVER week AS total, count(*) OVER week AS n
    FROM facts
    JOIN generated_minutes ON time_id = booking_ts
    WHERE carrier_id = 'UA' AND month = 2
    GROUP BY carrier_id, booking_ts
    WINDOW week AS (ORDER BY booking_ts
                    RANGE BETWEEN INTERVAL 72 HOUR PRECEDING AND INTERVAL 72 HOUR FOLLOWING)
)
SELECT carrier_id, booking_ts, strftime(booking_ts, '%d-%m-%Y') AS booking_day, revenue,
       (sign(total) * ((200 * abs(total) + n) // (2 * n)))::DOUBLE / 100 AS centered_avg_7d
FROM weeks
