SELECT pax, pax_female, pax_male, amount, client_id, booking_ts, departure_ts, arrival_ts,
       origin_id, dest_id, carrier_id, flight_id, cabin_id, payment_id
FROM facts
WHERE client_id = 1 AND flight_id = 2 AND cabin_id = 1 AND amount = 6000 AND payment_id = 1
