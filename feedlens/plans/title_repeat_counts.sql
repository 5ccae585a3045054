-- (source, title) pairs found in two or more records, with first and last event time.
SELECT source, title, count(*) AS records, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({enriched_messages})
WHERE title IS NOT NULL
GROUP BY source, title
HAVING count(*) >= 2
