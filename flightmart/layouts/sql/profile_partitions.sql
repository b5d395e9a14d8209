WITH cells AS (
    SELECT period_bucket, carrier_bucket, column_name, value AS number, value::VARCHAR AS text
    FROM bucketed_facts UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        pax, pax_female, pax_male, amount, client_id, flight_id, cabin_id, payment_id))
    UNION ALL
    SELECT period_bucket, carrier_bucket, column_name, epoch_us(value),
           strftime(value, '%Y-%m-%d %H:%M:%S.%f')
    FROM bucketed_facts
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (booking_ts, departure_ts, arrival_ts))
    UNION ALL
    SELECT period_bucket, carrier_bucket, column_name, NULL, value
    FROM bucketed_facts
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (origin_id, dest_id, carrier_id))
)
SELECT period_bucket, carrier_bucket, column_name, count(*) AS n_rows,
       count(*) - count(text) AS n_nulls, count(DISTINCT text) AS n_distinct,
       coalesce(arg_min(text, number), min(text)) AS min_value,
       coalesce(arg_max(text, number), max(text)) AS max_value
FROM cells
GROUP BY ALL
