WITH stored AS (
    SELECT 'cabins' AS table_name, cabin_id AS id, cabin_name AS name FROM cabins
    UNION ALL SELECT 'payment_methods', payment_id, payment_name FROM payment_methods
),
standard(table_name, place, name) AS (
    VALUES ('cabins', 1, 'FIRST'), ('cabins', 2, 'BUSINESS'), ('cabins', 3, 'ECONOMY'),
           ('payment_methods', 1, 'CASH'), ('payment_methods', 2, 'CARD'),
           ('payment_methods', 3, 'TRANSFER BANCAR')
),
largest AS (SELECT table_name, max(id) AS id FROM stored GROUP BY table_name)
SELECT *, false AS seeded FROM stored
UNION ALL
SELECT table_name, coalesce(id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY place),
       name, true
FROM standard
ANTI JOIN stored USING (table_name, name)
LEFT JOIN largest USING (table_name)
