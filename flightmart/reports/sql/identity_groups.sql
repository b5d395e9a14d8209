WITH RECURSIVE contacts AS (
    SELECT client_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM travelers WHERE contains(email, '@')
    UNION ALL
    SELECT client_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM travelers WHERE length(digits) >= 7
),
spokes AS (SELECT client_id AS a, min(client_id) OVER (PARTITION BY contact) AS b FROM contacts),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(client_id, origin) AS (
    SELECT client_id, client_id FROM travelers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = client_id WHERE origin < b
),
members AS (SELECT client_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT client_id, group_id, count(*) OVER same_group AS group_size,
       coalesce(sum(amount) OVER same_group, 0)::BIGINT AS group_amount
FROM members
LEFT JOIN (SELECT client_id, sum(amount) AS amount FROM bookings GROUP BY ALL) USING (client_id)
WINDOW same_group AS (PARTITION BY group_id)
