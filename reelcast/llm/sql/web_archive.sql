-- A digest in base 32 takes the bits of the SHA-1 five at a time.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
),
held AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS holder
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + ('0b' || substr(bits, place, 5))::INT, 1)
        FOR place IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id = holder, 'response', 'revisit') AS record_type,
    nullif(holder, page_id) AS refers_to
FROM held
