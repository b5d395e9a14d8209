WITH spend AS (
    SELECT client_id, city, sum(amount)::BIGINT AS revenue, count(*) OVER client AS n_cities,
           sum(revenue) OVER client AS total
    FROM facts
    JOIN airports ON airport_id = dest_id
    GROUP BY client_id, city
    WINDOW client AS (PARTITION BY client_id)
    QUALIFY revenue = max(revenue) OVER client
)
SELECT * EXCLUDE (total),
       (sign(revenue) * sign(total) * ((2000000 * abs(revenue::HUGEINT) + abs(total))
           // nullif(2 * abs(total), 0)))::DOUBLE / 1000000 AS share
FROM spend
