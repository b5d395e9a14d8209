WITH cells AS (
    SELECT DISTINCT 'booking_feed' AS table_name, message_id,
           [booking_id IS NULL, pax IS NULL, pax_female IS NULL, pax_male IS NULL,
            booking_ts IS NULL, amount IS NULL] AS is_null
    FROM booking_feed
    UNION ALL
    SELECT DISTINCT 'flight_feed', message_id,
           [flight_id IS NULL, duration IS NULL, distance IS NULL, seats IS NULL,
            departure_ts IS NULL, arrival_ts IS NULL]
    FROM flight_feed
),
required(table_name, names) AS (
    VALUES ('booking_feed',
            ['booking_id', 'pax', 'pax_female', 'pax_male', 'booking_ts', 'amount']),
           ('flight_feed',
            ['flight_id', 'duration', 'distance', 'seats', 'departure_ts', 'arrival_ts'])
)
SELECT table_name, column_name, count(message_id) AS n_messages,
       count(*) FILTER (is_null[i]) AS n_nulls,
       min(message_id) FILTER (is_null[i]) AS first_message_id
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS i
      FROM required)
LEFT JOIN cells USING (table_name)
GROUP BY ALL
