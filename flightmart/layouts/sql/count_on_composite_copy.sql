SELECT count(*) FILTER (carrier_id = 'HA' AND departure_ts BETWEEN '2015-01-01' AND '2015-01-31')
           AS n_filtered,
       count(*) FILTER (period_bucket = 0 AND carrier_bucket = 'HA') AS n_leaf
FROM bucketed_facts
