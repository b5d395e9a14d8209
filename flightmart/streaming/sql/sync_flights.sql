SELECT flight_id, aircraft_id, duration, distance, seats, cancelled FROM flights
