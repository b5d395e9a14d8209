SELECT carrier_bucket, count(*) AS n_rows, sum(amount)::BIGINT AS amount_total,
       count(DISTINCT carrier_id) AS n_carriers
FROM bucketed_facts
GROUP BY ALL
