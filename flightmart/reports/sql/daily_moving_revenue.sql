WITH weeks AS (
    SELECT carrier_id, booking_ts::DATE AS booking_date, sum(amount)::BIGINT AS revenue,
           count(*) OVER week AS n_days, sum(revenue) OVER week AS total
    FROM facts
    GROUP BY carrier_id, booking_date
    WINDOW week AS (PARTITION BY carrier_id ORDER BY booking_date
                    RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING)
)
SELECT * EXCLUDE (total),
       (sign(total) * ((200 * abs(total) + n_days) // (2 * n_days)))::DOUBLE / 100
           AS centered_avg_7d
FROM weeks
