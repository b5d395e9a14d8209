SELECT 'time_id' AS level, time_id, NULL::INT AS month, count(DISTINCT c.month) AS n_parents,
       min(c.month) AS min_parent, max(c.month) AS max_parent, count(*) AS n_rows
FROM calendar c
GROUP BY time_id
HAVING n_parents > 1 OR time_id IS NULL
UNION ALL
SELECT 'month', NULL, month, count(DISTINCT year), min(year), max(year), count(*)
FROM calendar
GROUP BY month
HAVING count(DISTINCT year) > 1
