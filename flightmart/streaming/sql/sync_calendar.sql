-- When all bookings arrive in one batch, each minute is keyed by its earliest time.
WITH times AS (
    SELECT unnest([booking_ts, departure_ts, arrival_ts]) AS ts
    FROM bookings JOIN flights USING (flight_id)
),
absent AS (
    SELECT date_trunc('minute', ts) AS minute_ts, date_trunc('second', min(ts)) AS time_id
    FROM times
    ANTI JOIN calendar c
      ON c.year = year(ts) AND c.month = month(ts) AND c.day_of_month = day(ts)
     AND c.hour = hour(ts) AND c.minute = minute(ts)
    GROUP BY minute_ts
)
SELECT *, dayofyear(time_id)::INT AS day_of_year, day(time_id)::INT AS day_of_month,
       (dayofweek(time_id) + 1)::INT AS day_of_week, month(time_id)::INT AS month,
       year(time_id)::INT AS year, (dayofweek(time_id) IN (0, 6))::INT AS is_weekend,
       hour(time_id)::INT AS hour, minute(time_id)::INT AS minute
FROM absent
