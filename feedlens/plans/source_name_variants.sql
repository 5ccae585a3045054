-- Sources that equal a known feed name only after trimming white space and lower-casing.
SELECT source, canonical, count(*) AS records, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (
  SELECT source, event_time,
         lower(regexp_replace(source, '^[\t\n\x0b\x0c\r\p{Z}]+|[\t\n\x0b\x0c\r\p{Z}]+$', '', 'g')) AS canonical
  FROM ({enriched_messages})
  WHERE source IS NOT NULL AND source NOT IN ('news_api', 'reddit', 'wikipedia', 'hackernews', 'public_dataset')
)
WHERE canonical IN ('news_api', 'reddit', 'wikipedia', 'hackernews', 'public_dataset')
GROUP BY source, canonical
