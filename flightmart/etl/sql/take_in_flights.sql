WITH flagged AS (
    SELECT DISTINCT message_id, flight_id,
           flight_id IS NULL OR duration IS NULL OR distance IS NULL OR seats IS NULL
               OR departure_ts IS NULL OR arrival_ts IS NULL AS missing,
           coalesce(cancelled NOT IN (0, 1) OR length(aircraft_id) > 7
               OR greatest(duration, distance, seats) > 9999
               OR least(duration, distance, seats) < -9999, false) AS invalid,
           carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM carriers)
               OR origin_id IS NOT NULL AND origin_id NOT IN (SELECT airport_id FROM airports)
               OR dest_id IS NOT NULL AND dest_id NOT IN (SELECT airport_id FROM airports) AS orphan
    FROM flight_feed
),
judged AS (
    SELECT *,
           EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = m.flight_id)
               OR EXISTS (SELECT 1 FROM flagged e
                          WHERE e.flight_id = m.flight_id AND e.message_id < m.message_id
                            AND NOT (e.missing OR e.invalid OR e.orphan)) AS duplicate
    FROM flagged m
)
SELECT *, NOT (missing OR invalid OR orphan OR duplicate) AS accepted FROM judged
