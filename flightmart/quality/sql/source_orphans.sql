WITH orphans(table_name, column_name, missing_value, parent_table) AS (
    SELECT 'bookings', 'client_id', client_id::VARCHAR, 'travelers'
    FROM bookings ANTI JOIN travelers USING (client_id)
    UNION ALL SELECT 'bookings', 'flight_id', flight_id::VARCHAR, 'flights'
    FROM bookings ANTI JOIN flights USING (flight_id)
    UNION ALL SELECT 'bookings', 'cabin_id', cabin_id::VARCHAR, 'cabins'
    FROM bookings ANTI JOIN cabins USING (cabin_id)
    UNION ALL SELECT 'bookings', 'payment_id', payment_id::VARCHAR, 'payment_methods'
    FROM bookings ANTI JOIN payment_methods USING (payment_id)
    UNION ALL SELECT 'flights', 'carrier_id', carrier_id, 'carriers'
    FROM flights ANTI JOIN carriers USING (carrier_id)
    UNION ALL SELECT 'flights', 'origin_id', origin_id, 'airports'
    FROM flights ANTI JOIN airports ON airport_id = origin_id
    UNION ALL SELECT 'flights', 'dest_id', dest_id, 'airports'
    FROM flights ANTI JOIN airports ON airport_id = dest_id
)
SELECT *, count(*) AS n_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
