SELECT 'Pasageri pe zi' AS label, departure_ts, sum(pax)::BIGINT AS pax_total,
       pax_total - lag(pax_total, 1, pax_total) OVER (ORDER BY departure_ts) AS pax_delta
FROM facts
JOIN generated_minutes ON time_id = departure_ts
WHERE day_of_year <= 15
GROUP BY departure_ts
