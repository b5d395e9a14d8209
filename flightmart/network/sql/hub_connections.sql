WITH flown AS (
    SELECT * FROM flights
    WHERE cancelled IS DISTINCT FROM 1 AND origin_id IS NOT NULL AND dest_id IS NOT NULL
),
connections AS (
    SELECT a.flight_id, count(*) AS n
    FROM (SELECT *, arrival_ts::DATE + unnest([0, 1]) AS onward_date FROM flown) a
    JOIN flown d ON d.origin_id = a.dest_id AND d.departure_ts::DATE = a.onward_date
    WHERE d.dest_id <> a.origin_id
      AND d.departure_ts BETWEEN a.arrival_ts + INTERVAL 45 MINUTE
                             AND a.arrival_ts + INTERVAL 4 HOUR
    GROUP BY ALL
)
SELECT dest_id AS airport_id, arrival_ts::DATE AS arrival_date, count(*) AS n_arrivals,
       coalesce(sum(n), 0)::BIGINT AS n_connections, count(*) - count(n) AS n_unconnected
FROM flown
LEFT JOIN connections USING (flight_id)
GROUP BY ALL
