WITH airborne AS (
    SELECT *, unnest(range(date_trunc('minute', greatest(departure_ts, TIMESTAMP '2015-01-01')),
                           least(arrival_ts, TIMESTAMP '2016-01-01'), INTERVAL 1 MINUTE)) AS time_id
    FROM flights
    LEFT JOIN (SELECT flight_id, sum(pax) AS pax FROM bookings GROUP BY ALL) USING (flight_id)
    WHERE cancelled IS DISTINCT FROM 1
)
SELECT time_id, count(flight_id) AS n_flights, coalesce(sum(pax), 0)::BIGINT AS pax_total
FROM generated_minutes
LEFT JOIN (SELECT * FROM airborne WHERE time_id >= departure_ts) USING (time_id)
GROUP BY time_id
