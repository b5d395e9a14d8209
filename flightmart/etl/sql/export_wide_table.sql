SELECT booking_id, pax, amount, distance, cancelled, carrier_name, cabin_name, payment_name,
       o.city AS origin_city, o.state AS origin_state, d.city AS dest_city, d.state AS dest_state,
       booked.day_of_year AS booking_day_of_year, departs.hour AS departure_hour,
       departs.is_weekend AS departure_is_weekend, arrives.hour AS arrival_hour
FROM facts
LEFT JOIN carriers USING (carrier_id)
LEFT JOIN cabins USING (cabin_id)
LEFT JOIN payment_methods USING (payment_id)
LEFT JOIN airports o ON o.airport_id = origin_id
LEFT JOIN airports d ON d.airport_id = dest_id
LEFT JOIN generated_minutes booked ON booked.time_id = booking_ts
LEFT JOIN generated_minutes departs ON departs.time_id = departure_ts
LEFT JOIN generated_minutes arrives ON arrives.time_id = arrival_ts
