SELECT carrier_id, departure_ts::DATE AS departure_date, count(*) AS n_bookings,
       sum(amount)::BIGINT AS refund_amount, sum(pax)::BIGINT AS pax_affected
FROM facts
WHERE cancelled = 1
GROUP BY ALL
