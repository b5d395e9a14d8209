SELECT client_id, month, sum(amount)::BIGINT AS amount, sum(pax)::BIGINT AS pax_in_month,
       (sum(pax_in_month) OVER (PARTITION BY client_id ORDER BY month))::BIGINT AS pax_to_date
FROM facts
JOIN generated_minutes ON time_id = booking_ts
WHERE client_id IN (1, 2, 3) AND pax > 7 AND pax_female > 5
GROUP BY client_id, month
