WITH gone_travelers AS (
    SELECT client_id FROM travelers SEMI JOIN delete_requests USING (client_id)
),
gone_airports AS (SELECT airport_id FROM airports SEMI JOIN delete_requests USING (airport_id)),
gone_carriers AS (SELECT carrier_id FROM carriers SEMI JOIN delete_requests USING (carrier_id)),
gone_cabins AS (SELECT cabin_id FROM cabins SEMI JOIN delete_requests USING (cabin_id)),
gone_methods AS (
    SELECT payment_id FROM payment_methods SEMI JOIN delete_requests USING (payment_id)
),
gone_flights AS (
    SELECT flight_id FROM flights
    WHERE flight_id IN (SELECT flight_id FROM delete_requests)
       OR carrier_id IN (FROM gone_carriers)
       OR origin_id IN (FROM gone_airports)
       OR dest_id IN (FROM gone_airports)
)
SELECT 'travelers' AS table_name, client_id::VARCHAR AS row_key, true AS requested
FROM gone_travelers
UNION ALL SELECT 'airports', airport_id, true FROM gone_airports
UNION ALL SELECT 'carriers', carrier_id, true FROM gone_carriers
UNION ALL SELECT 'cabins', cabin_id::VARCHAR, true FROM gone_cabins
UNION ALL SELECT 'payment_methods', payment_id::VARCHAR, true FROM gone_methods
UNION ALL
SELECT 'flights', flight_id::VARCHAR,
       coalesce(flight_id IN (SELECT flight_id FROM delete_requests), false)
FROM gone_flights
UNION ALL
SELECT 'bookings', booking_id::VARCHAR, false
FROM bookings
WHERE client_id IN (FROM gone_travelers)
   OR flight_id IN (FROM gone_flights)
   OR cabin_id IN (FROM gone_cabins)
   OR payment_id IN (FROM gone_methods)
