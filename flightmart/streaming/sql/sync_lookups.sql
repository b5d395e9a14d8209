SELECT 'dim_airport' AS table_name, airport_id AS member_key, city AS name, state FROM airports
UNION ALL SELECT 'dim_carrier', carrier_id, carrier_name, NULL FROM carriers
UNION ALL SELECT 'dim_cabin', cabin_id::VARCHAR, cabin_name, NULL FROM cabins
UNION ALL SELECT 'dim_payment', payment_id::VARCHAR, payment_name, NULL FROM payment_methods
