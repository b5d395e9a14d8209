WITH restated AS (
    SELECT * EXCLUDE (message_id, received_ts) FROM flight_feed
    WHERE flight_id IS NOT NULL AND duration IS NOT NULL AND distance IS NOT NULL
      AND seats IS NOT NULL AND departure_ts IS NOT NULL AND arrival_ts IS NOT NULL
      AND coalesce(cancelled, 0) IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY received_ts DESC, message_id DESC) = 1
), current_flights AS (
    FROM restated UNION ALL BY NAME FROM flights ANTI JOIN restated USING (flight_id)
)
SELECT carrier_id, cabin_name, sum(amount)::BIGINT AS refund_amount,
    sum(pax)::BIGINT AS pax_affected, grouping(carrier_id, cabin_name)::INT AS grouping_level
FROM bookings JOIN current_flights USING (flight_id) JOIN cabins USING (cabin_id)
WHERE client_id IS NOT NULL
  AND pax BETWEEN 1 AND 10 AND pax_female BETWEEN 0 AND 10 AND pax_male BETWEEN 0 AND 10
  AND cancelled = 1 AND departure_ts BETWEEN '2015-02-01' AND '2015-02-28'
GROUP BY ROLLUP (carrier_id, cabin_name)
HAVING count(*) > 0
