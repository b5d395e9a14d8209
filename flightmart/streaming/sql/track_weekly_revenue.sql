SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, payment_id,
       count(*) AS n_messages, sum(amount)::BIGINT AS revenue
FROM (
    SELECT payment_id, amount, booking_ts::DATE - to_days(unnest(range(7))) AS window_start
    FROM (SELECT DISTINCT * FROM booking_feed)
    WHERE booking_ts IS NOT NULL AND amount BETWEEN 0 AND 99999999
)
GROUP BY ALL
