SELECT page_id, strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits are four digits of base 32.
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            ((('0x' || substr(digest, 5 * (place // 4) + 1, 5))::BIGINT >> (15 - 5 * (place % 4))) & 31) + 1, 1)
        FOR place IN range(32)], '') AS payload_digest,
    CASE WHEN row_number() OVER copies = 1 THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN row_number() OVER copies > 1 THEN first_value(page_id) OVER copies END AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest FROM pages)
WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
