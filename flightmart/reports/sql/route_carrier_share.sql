WITH markets AS (
    SELECT date_trunc('month', departure_ts)::DATE AS departure_month, origin_id, dest_id,
           carrier_id, sum(amount)::BIGINT AS revenue,
           (sum(revenue) OVER (PARTITION BY departure_month, origin_id, dest_id))::BIGINT
               AS route_revenue
    FROM facts
    WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL
    GROUP BY departure_month, origin_id, dest_id, carrier_id
)
SELECT *,
       (sign(revenue) * sign(route_revenue)
           * ((2000000 * abs(revenue::HUGEINT) + abs(route_revenue))
              // nullif(2 * abs(route_revenue), 0)))::DOUBLE / 1000000 AS share
FROM markets
