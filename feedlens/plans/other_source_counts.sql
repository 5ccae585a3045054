-- Records of source blog per 15-minute window.
SELECT CAST(floor(event_us / 900000000) AS BIGINT) * 900 AS window_start,
       CAST(floor(event_us / 900000000) AS BIGINT) * 900 + 900 AS window_end, count(*) AS count
FROM ({enriched_messages})
WHERE event_us IS NOT NULL AND source = 'blog'
GROUP BY ALL
