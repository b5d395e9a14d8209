WITH latest AS (
    SELECT flight_id, aircraft_id, duration, distance, seats, cancelled
    FROM flight_feed
    WHERE flight_id IS NOT NULL AND duration IS NOT NULL AND distance IS NOT NULL
      AND seats IS NOT NULL AND coalesce(cancelled, 0) IN (0, 1)
    QUALIFY row_number()
        OVER (PARTITION BY flight_id ORDER BY received_ts DESC, message_id DESC) = 1
),
stored AS (SELECT flight_id, aircraft_id, duration, distance, seats, cancelled FROM flights),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM stored)
SELECT *, CASE WHEN flight_id IN (SELECT flight_id FROM stored) THEN 'updated'
               ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (flight_id)
