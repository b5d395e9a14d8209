WITH legs AS (
    SELECT flight_id, aircraft_id, departure_ts,
           lag(flight_id) OVER rotation AS previous_flight_id,
           (epoch_us(departure_ts) - epoch_us(lag(arrival_ts) OVER rotation)) // 60000000
               AS ground_minutes,
           coalesce(max(arrival_ts) OVER (rotation ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    > departure_ts, false) AS is_overlap,
           coalesce(origin_id <> lag(dest_id) OVER rotation, true) AS is_break
    FROM flights
    WHERE aircraft_id IS NOT NULL AND cancelled IS DISTINCT FROM 1
    WINDOW rotation AS (PARTITION BY aircraft_id ORDER BY departure_ts, flight_id)
)
SELECT * EXCLUDE (departure_ts, is_break),
       count(*) FILTER (is_break) OVER (PARTITION BY aircraft_id ORDER BY departure_ts, flight_id)
           AS chain_no
FROM legs
