SELECT *
FROM travelers
WHERE client_id IN (
    SELECT client_id FROM bookings JOIN flights USING (flight_id) WHERE cancelled = 1
)
