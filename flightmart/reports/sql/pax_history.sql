SELECT departure_ts, sum(pax)::BIGINT AS pax_total, lag(departure_ts) OVER timeline AS previous_ts,
       pax_total - lag(pax_total, 1, pax_total) OVER timeline AS pax_delta,
       (sum(pax_total) OVER timeline)::BIGINT AS pax_to_date
FROM facts
GROUP BY departure_ts
WINDOW timeline AS (ORDER BY departure_ts)
