-- Facts with the partitions that they belong to.
SELECT *,
       CASE WHEN departure_ts < '2015-02-01' THEN 0
            WHEN departure_ts < '2015-03-01' THEN 1 ELSE 2 END AS period_bucket,
       CASE WHEN carrier_id IN (SELECT carrier_id FROM carriers) THEN carrier_id
            ELSE '_rest' END AS carrier_bucket
FROM facts
