SELECT *,
       (sign(sales) * sign(total_sales) * ((2000000 * abs(sales::HUGEINT) + abs(total_sales))
           // nullif(2 * abs(total_sales), 0)))::DOUBLE / 1000000 AS share
FROM (
    SELECT payment_name, sum(amount)::BIGINT AS sales, (sum(sales) OVER ())::BIGINT AS total_sales
    FROM facts
    JOIN payment_methods USING (payment_id)
    GROUP BY payment_name
)
