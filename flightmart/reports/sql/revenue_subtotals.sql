SELECT CASE grouping(year, month, day_of_month)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS time_level,
       year, month, day_of_month, grouping(carrier_id) = 1 AS all_carriers, carrier_id,
       count(*) AS n_bookings, sum(amount)::BIGINT AS revenue, sum(pax)::BIGINT AS pax_total,
       count(DISTINCT client_id) AS n_clients
FROM (
    SELECT *, year(departure_ts)::INT AS year, month(departure_ts)::INT AS month,
           day(departure_ts)::INT AS day_of_month
    FROM facts
)
GROUP BY ROLLUP (year, month, day_of_month), ROLLUP (carrier_id)
HAVING count(*) > 0
