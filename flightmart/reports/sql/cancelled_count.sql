SELECT count(*) AS n_bookings FROM facts WHERE cancelled = 1 AND payment_id = 2
