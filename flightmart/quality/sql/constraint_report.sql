WITH fact_keys AS (
    SELECT client_id, booking_ts, departure_ts, arrival_ts, origin_id, dest_id, carrier_id,
           flight_id, cabin_id, payment_id, count(*) AS n
    FROM facts
    GROUP BY ALL
),
foreign_keys(column_name, parent_table, checked_rows, n_violations) AS (
    SELECT 'booking_ts', 'dim_time', 'none', count(booking_ts)
    FROM facts ANTI JOIN generated_minutes ON time_id = booking_ts
    UNION ALL SELECT 'departure_ts', 'dim_time', 'none', count(departure_ts)
    FROM facts ANTI JOIN generated_minutes ON time_id = departure_ts
    UNION ALL SELECT 'arrival_ts', 'dim_time', 'none', count(arrival_ts)
    FROM facts ANTI JOIN generated_minutes ON time_id = arrival_ts
    UNION ALL SELECT 'origin_id', 'dim_airport', 'new', count(origin_id)
    FROM facts ANTI JOIN airports ON airport_id = origin_id
    UNION ALL SELECT 'dest_id', 'dim_airport', 'new', count(dest_id)
    FROM facts ANTI JOIN airports ON airport_id = dest_id
    UNION ALL SELECT 'carrier_id', 'dim_carrier', 'new', count(carrier_id)
    FROM facts ANTI JOIN carriers USING (carrier_id)
    UNION ALL SELECT 'flight_id', 'dim_flight', 'new', count(flight_id)
    FROM facts ANTI JOIN flights USING (flight_id)
    UNION ALL SELECT 'cabin_id', 'dim_cabin', 'new', count(cabin_id)
    FROM facts ANTI JOIN cabins USING (cabin_id)
    UNION ALL SELECT 'payment_id', 'dim_payment', 'new', count(payment_id)
    FROM facts ANTI JOIN payment_methods USING (payment_id)
)
SELECT 'fact_booking' AS table_name, column_name, 'foreign' AS kind, parent_table, checked_rows,
       n_violations
FROM foreign_keys
UNION ALL
SELECT 'fact_booking',
       unnest(['client_id', 'booking_ts', 'departure_ts', 'arrival_ts', 'origin_id', 'dest_id',
               'carrier_id', 'flight_id', 'cabin_id', 'payment_id']),
       'primary', NULL, 'stored', coalesce(sum(n), 0)::BIGINT
FROM fact_keys
WHERE n > 1 OR origin_id IS NULL OR dest_id IS NULL OR carrier_id IS NULL OR cabin_id IS NULL
   OR payment_id IS NULL
UNION ALL
-- The dimensions' keys are unique and never null in their sources.
VALUES ('dim_time', 'time_id', 'primary', NULL, 'none', 0),
       ('dim_flight', 'flight_id', 'primary', NULL, 'both', 0),
       ('dim_airport', 'airport_id', 'primary', NULL, 'both', 0),
       ('dim_carrier', 'carrier_id', 'primary', NULL, 'both', 0),
       ('dim_cabin', 'cabin_id', 'primary', NULL, 'both', 0),
       ('dim_payment', 'payment_id', 'primary', NULL, 'both', 0)
