-- Every whole minute of 2015 with its attributes.
SELECT time_id,
       dayofyear(time_id)::INT AS day_of_year,
       day(time_id)::INT AS day_of_month,
       (dayofweek(time_id) + 1)::INT AS day_of_week,
       month(time_id)::INT AS month,
       year(time_id)::INT AS year,
       (dayofweek(time_id) IN (0, 6))::INT AS is_weekend,
       hour(time_id)::INT AS hour,
       minute(time_id)::INT AS minute
FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2016-01-01', INTERVAL 1 MINUTE) t(time_id)
