-- Bookings that have a flight and meet the star's check rules, with all columns of both.
SELECT *
FROM bookings
JOIN flights USING (flight_id)
WHERE client_id IS NOT NULL
  AND pax BETWEEN 1 AND 10
  AND pax_female BETWEEN 0 AND 10
  AND pax_male BETWEEN 0 AND 10
