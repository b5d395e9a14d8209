SELECT lookup, flight_id, count(*) AS n_facts, sum(amount)::BIGINT AS amount_total, seats, cancelled
FROM (
    SELECT 'flight' AS lookup, * FROM facts WHERE flight_id = 2
    UNION ALL SELECT 'client', * FROM facts WHERE client_id = 1
    UNION ALL SELECT 'payment', * FROM facts WHERE payment_id = 1
    UNION ALL SELECT 'carrier', * FROM facts WHERE carrier_id IN (
        SELECT carrier_id FROM carriers
        WHERE carrier_name = (SELECT carrier_name FROM carriers WHERE carrier_id = 'HA')
    )
)
GROUP BY ALL
