SELECT 'fact_booking' AS table_name, payment_id AS cluster_value, count(*) AS n_rows,
       sum(amount)::BIGINT AS total
FROM facts
GROUP BY payment_id
UNION ALL
SELECT 'dim_flight', cancelled, count(*), sum(seats)::BIGINT FROM flights GROUP BY cancelled
