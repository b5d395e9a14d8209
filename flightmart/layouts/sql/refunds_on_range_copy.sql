SELECT carrier_id, cabin_name, sum(amount)::BIGINT AS refund_amount,
       sum(pax)::BIGINT AS pax_affected, grouping(carrier_id, cabin_name)::INT AS grouping_level
FROM facts
JOIN cabins USING (cabin_id)
WHERE cancelled = 1 AND departure_ts BETWEEN '2015-02-01' AND '2015-02-28'
GROUP BY ROLLUP (carrier_id, cabin_name)
HAVING count(*) > 0
