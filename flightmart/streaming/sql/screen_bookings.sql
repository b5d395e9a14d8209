SELECT booking_id, unnest(failed_rules) AS rule, flight_id, amount FROM judged_bookings
