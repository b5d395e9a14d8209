WITH RECURSIVE legs AS (
    SELECT carrier_id, origin_id, dest_id, min(distance)::BIGINT AS distance
    FROM flights
    WHERE cancelled IS DISTINCT FROM 1 AND carrier_id IS NOT NULL AND origin_id <> dest_id
    GROUP BY ALL
),
paths(carrier_id, origin_id, dest_id, n_legs, total_distance)
USING KEY (carrier_id, origin_id, dest_id) AS (
    SELECT carrier_id, origin_id, dest_id, 1, distance FROM legs
    UNION ALL
    SELECT p.carrier_id, p.origin_id, l.dest_id, p.n_legs + 1, min(p.total_distance + l.distance)
    FROM paths p
    JOIN legs l ON l.carrier_id = p.carrier_id AND l.origin_id = p.dest_id
    ANTI JOIN recurring.paths k
      ON k.carrier_id = p.carrier_id AND k.origin_id = p.origin_id AND k.dest_id = l.dest_id
    WHERE l.dest_id <> p.origin_id
    GROUP BY ALL
)
SELECT * FROM paths
