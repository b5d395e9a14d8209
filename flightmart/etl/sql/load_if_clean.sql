WITH candidates AS (SELECT * FROM bookings JOIN flights USING (flight_id)),
tested AS (
    SELECT 'pax' AS rule, booking_id AS id, pax NOT BETWEEN 1 AND 10 AS fails FROM candidates
    UNION ALL SELECT 'pax_female', booking_id, pax_female NOT BETWEEN 0 AND 10 FROM candidates
    UNION ALL SELECT 'pax_male', booking_id, pax_male NOT BETWEEN 0 AND 10 FROM candidates
    UNION ALL SELECT 'client_id', booking_id, client_id IS NULL FROM candidates
    UNION ALL SELECT 'cancelled', flight_id, cancelled NOT IN (0, 1) FROM flights
)
SELECT rule, count(id) AS n_checked, count(*) FILTER (fails) AS n_violations,
       min(id) FILTER (fails) AS first_id,
       NOT EXISTS (SELECT 1 FROM tested WHERE fails) AS published
FROM (VALUES ('pax'), ('pax_female'), ('pax_male'), ('client_id'), ('cancelled')) rules(rule)
LEFT JOIN tested USING (rule)
GROUP BY rule
