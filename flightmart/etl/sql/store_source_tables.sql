WITH counted AS (
    SELECT 'bookings' AS table_name, count(*) AS n_rows,
           [UNPACK(count(COLUMNS(*)))] AS filled, [UNPACK(count(DISTINCT COLUMNS(*)))] AS different
    FROM bookings
    UNION ALL
    SELECT 'flights', count(*), [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))]
    FROM flights
    UNION ALL
    SELECT 'travelers', count(*), [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))]
    FROM travelers
    UNION ALL
    SELECT 'airports', count(*), [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))]
    FROM airports
    UNION ALL
    SELECT 'carriers', count(*), [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))]
    FROM carriers
    UNION ALL
    SELECT 'cabins', count(*), [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))]
    FROM cabins
    UNION ALL
    SELECT 'payment_methods', count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))]
    FROM payment_methods
)
SELECT table_name, column_name, ordinal_position::INT AS position, n_rows,
       n_rows - filled[ordinal_position] AS n_nulls, different[ordinal_position] AS n_distinct
FROM counted
JOIN information_schema.columns USING (table_name)
