WITH tested AS (
    SELECT 'booking_feed' AS table_name, message_id, unnest([
        ('source', 'pax', pax::BIGINT, pax <= 0),
        ('source', 'pax_female', pax_female, pax_female < 0),
        ('source', 'pax_male', pax_male, pax_male < 0),
        ('source', 'amount', amount, amount < 0),
        ('star', 'pax', pax, pax NOT BETWEEN 1 AND 10),
        ('star', 'pax_female', pax_female, pax_female NOT BETWEEN 0 AND 10),
        ('star', 'pax_male', pax_male, pax_male NOT BETWEEN 0 AND 10),
        ('star', 'amount', amount, amount IS NULL),
        ('star', 'client_id', client_id, client_id IS NULL)]) AS test
    FROM booking_feed
    UNION ALL
    SELECT 'flight_feed', message_id, unnest([
        ('source', 'cancelled', cancelled::BIGINT, cancelled NOT IN (0, 1)),
        ('star', 'cancelled', cancelled, cancelled NOT IN (0, 1))])
    FROM flight_feed
)
SELECT DISTINCT table_name, message_id, test[1] AS rule_set, test[2] AS column_name,
       test[3] AS value
FROM tested
WHERE test[4]
