-- Gaps of over 12 hours between the good snapshots of enabled instances, or up to the reference instant.
WITH seen AS (
    SELECT DISTINCT url_id, created FROM snapshots
    WHERE doctype <> 'error' AND created <= TIMESTAMP '2024-04-30 12:00:00' AND url_id IN (SELECT id FROM urls WHERE enabled)
),
steps AS (SELECT *, lead(created) OVER (PARTITION BY url_id ORDER BY created) AS seen_again FROM seen)
SELECT url_id, created AS last_seen, created + INTERVAL 12 HOUR AS silent_at, seen_again FROM steps
WHERE coalesce(seen_again, TIMESTAMP '2024-04-30 12:00:00') > created + INTERVAL 12 HOUR
