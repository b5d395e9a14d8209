-- Every booking with the rules for new facts that it fails.
SELECT b.*, f.departure_ts, f.arrival_ts, f.origin_id, f.dest_id, f.carrier_id,
       list_distinct([
           CASE WHEN f.flight_id IS NULL THEN 'flight_id' END,
           CASE WHEN client_id IS NULL THEN 'client_id' END,
           CASE WHEN pax NOT BETWEEN 1 AND 10 THEN 'pax' END,
           CASE WHEN pax_female NOT BETWEEN 0 AND 10 THEN 'pax_female' END,
           CASE WHEN pax_male NOT BETWEEN 0 AND 10 THEN 'pax_male' END,
           CASE WHEN b.cabin_id IS NOT NULL AND cb.cabin_id IS NULL THEN 'cabin_id' END,
           CASE WHEN b.payment_id IS NOT NULL AND p.payment_id IS NULL THEN 'payment_id' END,
           CASE WHEN f.carrier_id IS NOT NULL AND c.carrier_id IS NULL THEN 'carrier_id' END,
           CASE WHEN f.origin_id IS NOT NULL AND o.airport_id IS NULL THEN 'origin_id' END,
           CASE WHEN f.dest_id IS NOT NULL AND d.airport_id IS NULL THEN 'dest_id' END
       ]) AS failed_rules
FROM bookings b
LEFT JOIN flights f ON f.flight_id = b.flight_id
LEFT JOIN cabins cb ON cb.cabin_id = b.cabin_id
LEFT JOIN payment_methods p ON p.payment_id = b.payment_id
LEFT JOIN carriers c ON c.carrier_id = f.carrier_id
LEFT JOIN airports o ON o.airport_id = f.origin_id
LEFT JOIN airports d ON d.airport_id = f.dest_id
