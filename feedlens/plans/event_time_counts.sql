-- Records with an event time per 5-minute window, all sources.
SELECT CAST(floor(event_us / 300000000) AS BIGINT) * 300 AS window_start,
       CAST(floor(event_us / 300000000) AS BIGINT) * 300 + 300 AS window_end, count(*) AS count
FROM ({enriched_messages})
WHERE event_us IS NOT NULL
GROUP BY ALL
