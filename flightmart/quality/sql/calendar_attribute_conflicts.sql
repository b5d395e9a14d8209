SELECT time_id, count(*) AS n_rows,
       count(DISTINCT (day_of_week, day_of_month, day_of_year)) AS n_variants,
       count(DISTINCT day_of_week) AS n_day_of_week, count(DISTINCT day_of_month) AS n_day_of_month,
       count(DISTINCT day_of_year) AS n_day_of_year
FROM calendar
WHERE time_id IS NOT NULL
GROUP BY time_id
HAVING n_variants > 1
