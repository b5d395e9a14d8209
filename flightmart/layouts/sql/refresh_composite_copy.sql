WITH afterwards AS (
    SELECT departure_ts, carrier_id, amount, false AS is_new FROM facts
    UNION ALL
    SELECT departure_ts, carrier_id, amount, true
    FROM new_bookings JOIN flights USING (flight_id)
    WHERE client_id IS NOT NULL AND amount IS NOT NULL AND pax BETWEEN 1 AND 10
      AND pax_female BETWEEN 0 AND 10 AND pax_male BETWEEN 0 AND 10
)
SELECT (departure_ts >= '2015-02-01')::INT + (departure_ts >= '2015-03-01')::INT AS period_bucket,
       coalesce(c.carrier_id, '_rest') AS carrier_bucket, count(*) FILTER (NOT is_new) AS n_before,
       count(*) FILTER (is_new) AS n_added, sum(amount)::BIGINT AS amount_after
FROM afterwards a
LEFT JOIN carriers c ON c.carrier_id = a.carrier_id
GROUP BY ALL
