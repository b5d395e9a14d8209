SELECT carrier_name, city, sum(amount)::BIGINT AS revenue
FROM facts
JOIN carriers USING (carrier_id)
JOIN airports ON airport_id = dest_id
GROUP BY carrier_name, city
QUALIFY rank() OVER (PARTITION BY carrier_name ORDER BY revenue DESC) = 1
