WITH repaired AS (
    SELECT DISTINCT message_id, carrier_id, origin_id, dest_id,
           nullif(upper(trim(carrier_id, ' ')), '') AS c,
           nullif(upper(trim(origin_id, ' ')), '') AS o,
           nullif(upper(trim(dest_id, ' ')), '') AS d
    FROM flight_feed
)
SELECT message_id, c AS carrier_id, o AS origin_id, d AS dest_id,
       (c IS DISTINCT FROM r.carrier_id)::INT + (o IS DISTINCT FROM r.origin_id)::INT
           + (d IS DISTINCT FROM r.dest_id)::INT AS n_changed,
       (c IS NOT NULL AND c NOT IN (SELECT carrier_id FROM carriers))::INT
           + (o IS NOT NULL AND o NOT IN (SELECT airport_id FROM airports))::INT
           + (d IS NOT NULL AND d NOT IN (SELECT airport_id FROM airports))::INT AS n_unknown
FROM repaired r
