WITH flagged AS (
    SELECT time_id IS NULL AS null_key,
           count(DISTINCT year) OVER (PARTITION BY month) > 1
               OR time_id IS NOT NULL AND count(DISTINCT month) OVER instant > 1 AS hierarchy,
           time_id IS NOT NULL
               AND count(DISTINCT (day_of_week, day_of_month, day_of_year)) OVER instant > 1
               AS attribute
    FROM calendar
    WINDOW instant AS (PARTITION BY time_id)
)
SELECT 'st_id2' AS run_id, count(*) AS n_rows, count(*) FILTER (null_key) AS n_null_key,
       count(*) FILTER (hierarchy) AS n_hierarchy, count(*) FILTER (attribute) AS n_attribute,
       count(*) FILTER (null_key OR hierarchy OR attribute) AS n_flagged
FROM flagged
