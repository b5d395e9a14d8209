WITH offers AS (
    SELECT 'dim_flight' AS table_name, message_id, flight_id::VARCHAR AS member_key,
        flight_id IS NULL OR duration IS NULL OR distance IS NULL OR seats IS NULL AS missing,
        cancelled NOT IN (0, 1) OR length(aircraft_id) > 7 OR least(duration, distance, seats) < -9999
            OR greatest(duration, distance, seats) > 9999 AS invalid
    FROM flight_feed
    UNION
    SELECT 'dim_airport', message_id, airport_id, airport_id || city || state IS NULL,
        length(airport_id) > 4 OR length(city) > 60 OR length(state) > 5
    FROM lookup_inserts WHERE table_name = 'airports'
    UNION
    SELECT 'dim_carrier', message_id, carrier_id, carrier_id || carrier_name IS NULL,
        length(carrier_id) > 3 OR length(carrier_name) > 50
    FROM lookup_inserts WHERE table_name = 'carriers'
    UNION
    SELECT 'dim_cabin', message_id, cabin_id::VARCHAR, cabin_id IS NULL OR cabin_name IS NULL,
        length(cabin_name) > 20
    FROM lookup_inserts WHERE table_name = 'cabins'
    UNION
    SELECT 'dim_payment', message_id, payment_id::VARCHAR, payment_id IS NULL OR payment_name IS NULL,
        length(payment_name) > 30
    FROM lookup_inserts WHERE table_name = 'payment_methods'
), held (table_name, member_key, is_held) AS (
    SELECT 'dim_flight', flight_id::VARCHAR, true FROM flights
    UNION ALL SELECT 'dim_airport', airport_id, true FROM airports
    UNION ALL SELECT 'dim_carrier', carrier_id, true FROM carriers
    UNION ALL SELECT 'dim_cabin', cabin_id::VARCHAR, true FROM cabins
    UNION ALL SELECT 'dim_payment', payment_id::VARCHAR, true FROM payment_methods
)
SELECT table_name, message_id, member_key,
    CASE
        WHEN missing THEN 'missing'
        WHEN invalid THEN 'invalid'
        WHEN is_held OR message_id > min(message_id) FILTER (NOT missing AND invalid IS NOT TRUE)
            OVER (PARTITION BY table_name, member_key) THEN 'duplicate'
        ELSE 'accepted'
    END AS verdict
FROM offers LEFT JOIN held USING (table_name, member_key)
