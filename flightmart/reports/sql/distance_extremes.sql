WITH marked AS (
    SELECT *, distance = min(distance) OVER (PARTITION BY carrier_name) AS is_shortest,
           distance = max(distance) OVER (PARTITION BY carrier_name) AS is_longest
    FROM facts
    JOIN carriers USING (carrier_id)
)
SELECT carrier_name,
       min(booking_ts) FILTER (is_shortest) AS first_booking_shortest,
       min(booking_ts) FILTER (is_longest) AS first_booking_longest,
       min(distance) AS min_distance,
       max(booking_ts) FILTER (is_shortest) AS last_booking_shortest,
       max(booking_ts) FILTER (is_longest) AS last_booking_longest,
       max(distance) AS max_distance
FROM marked
GROUP BY carrier_name
