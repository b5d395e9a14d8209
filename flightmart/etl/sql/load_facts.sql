SELECT pax, pax_female, pax_male, amount, client_id, booking_ts, departure_ts, arrival_ts,
       origin_id, dest_id, carrier_id, flight_id, cabin_id, payment_id
FROM facts
