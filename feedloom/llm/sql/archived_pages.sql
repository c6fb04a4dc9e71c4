WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex_digest,
        max(page_id) OVER copies AS original,
        row_number() OVER (copies ORDER BY page_id DESC NULLS LAST) > 1 AS is_revisit
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, ''))
)
SELECT page_id, payload_bytes,
    -- Five hexadecimal digits are four of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex_digest, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM payloads
