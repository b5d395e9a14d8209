SELECT period_bucket, count(*) AS n_rows, sum(amount)::BIGINT AS amount_total,
       min(departure_ts) AS first_departure, max(departure_ts) AS last_departure
FROM bucketed_facts
GROUP BY ALL
