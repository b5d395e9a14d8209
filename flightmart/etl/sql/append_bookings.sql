WITH outcomes AS (
    SELECT carrier_id, amount, 'stored' AS outcome FROM facts
    UNION ALL
    SELECT carrier_id, amount,
           CASE WHEN amount BETWEEN -99999999 AND 99999999
                 AND client_id IS NOT NULL
                 AND coalesce(pax, 1) BETWEEN 1 AND 10
                 AND coalesce(pax_female, 0) BETWEEN 0 AND 10
                 AND coalesce(pax_male, 0) BETWEEN 0 AND 10
                 AND (cabin_id IS NULL OR cabin_id IN (SELECT cabin_id FROM cabins))
                 AND (payment_id IS NULL OR payment_id IN (SELECT payment_id FROM payment_methods))
                 AND (carrier_id IS NULL OR carrier_id IN (SELECT carrier_id FROM carriers))
                 AND (origin_id IS NULL OR origin_id IN (SELECT airport_id FROM airports))
                 AND (dest_id IS NULL OR dest_id IN (SELECT airport_id FROM airports))
                THEN 'appended' ELSE 'rejected' END
    FROM new_bookings JOIN flights USING (flight_id)
)
SELECT carrier_id,
       count(*) FILTER (outcome = 'stored') AS n_stored,
       count(*) FILTER (outcome = 'appended') AS n_appended,
       count(*) FILTER (outcome = 'rejected') AS n_rejected,
       coalesce(sum(amount) FILTER (outcome <> 'rejected'), 0)::BIGINT AS amount_after
FROM outcomes
GROUP BY carrier_id
