WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('000' || substr(bits, i, 5))::BIT::UTINYINT]
        FOR i IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id < response_id, 'revisit', 'response') AS record_type,
    if(page_id < response_id, response_id, NULL) AS refers_to
FROM payloads
