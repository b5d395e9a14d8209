WITH cells AS (
    SELECT 'bookings' AS holder, to_json(bookings) AS record FROM bookings
    UNION ALL SELECT 'flights', to_json(flights) FROM flights
    UNION ALL SELECT 'travelers', to_json(travelers) FROM travelers
    UNION ALL SELECT 'airports', to_json(airports) FROM airports
    UNION ALL SELECT 'carriers', to_json(carriers) FROM carriers
    UNION ALL SELECT 'cabins', to_json(cabins) FROM cabins
    UNION ALL SELECT 'payment_methods', to_json(payment_methods) FROM payment_methods
    UNION ALL SELECT 'csv_lines', to_json(csv_lines) FROM csv_lines
), spelt AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, holder,
        record ->> column_name AS text
    FROM information_schema.columns LEFT JOIN cells ON holder = table_name
    WHERE table_name IN ('bookings', 'flights', 'travelers', 'airports', 'carriers', 'cabins',
        'payment_methods', 'csv_lines')
)
SELECT table_name, column_name, count(holder) AS n_rows, count(holder) - count(text) AS n_nulls,
    count(DISTINCT text) AS n_distinct,
    if(is_text, coalesce(sum(length(text)), 0), NULL)::BIGINT AS n_chars,
    if(is_text, count(*) FILTER (regexp_matches(text, '[,"\r\n]')), NULL) AS n_special
FROM spelt
GROUP BY table_name, column_name, is_text
