SELECT cancelled, payment_id, count(*) AS n_bookings, sum(amount)::BIGINT AS amount_total
FROM facts
GROUP BY ALL
