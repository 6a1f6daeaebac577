-- What each page is found to be when its archive is read back.
SELECT
    page_id,
    strlen(coalesce(html, '')) AS payload_bytes,
    sha256(coalesce(html, '')) AS payload_digest,
    if(payload_bytes >= 100 AND row_number() OVER alike > 1, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', min(page_id) OVER alike, NULL) AS refers_to
FROM pages
WINDOW alike AS (PARTITION BY html ORDER BY page_id NULLS LAST)
