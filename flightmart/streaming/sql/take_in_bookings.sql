WITH screened AS (
    SELECT DISTINCT message_id, booking_id,
           CASE WHEN booking_id IS NULL OR pax IS NULL OR pax_female IS NULL OR pax_male IS NULL
                  OR booking_ts IS NULL OR amount IS NULL THEN 'missing'
                WHEN pax NOT BETWEEN 1 AND 99 OR pax_female NOT BETWEEN 0 AND 99
                  OR pax_male NOT BETWEEN 0 AND 99 OR amount NOT BETWEEN 0 AND 99999999 THEN 'range'
                WHEN client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM travelers)
                  OR flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights)
                  OR cabin_id IS NOT NULL AND cabin_id NOT IN (SELECT cabin_id FROM cabins)
                  OR payment_id IS NOT NULL
                     AND payment_id NOT IN (SELECT payment_id FROM payment_methods) THEN 'orphan'
           END AS fault
    FROM booking_feed
)
SELECT message_id, booking_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN booking_id IN (SELECT booking_id FROM bookings)
              OR row_number() OVER (PARTITION BY booking_id, fault ORDER BY message_id) > 1
            THEN 'duplicate'
            ELSE 'accepted' END AS verdict
FROM screened
