WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, instr(filter_order, letter)::INT AS step, letter
    FROM orders, letters WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        CASE WHEN len(words) < 50 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), applied AS (
    SELECT *, contains(failed, letter) AS fails,
        length(regexp_extract(filter_order, '^[^-' || failed || ']*')) + 1 AS removed_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(removed_at > step, n, 0))::BIGINT AS kept,
        sum(if(removed_at = step, n, 0))::BIGINT AS removed,
        sum(if(removed_at < step AND fails, n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(removed_at = step AND quality = 1, n, 0))::BIGINT AS good_lost,
        sum(if(removed_at = step AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counted
