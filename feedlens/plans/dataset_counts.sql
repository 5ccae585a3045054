-- Records per dataset URL per 30-minute window.
SELECT dataset_url, CAST(floor(event_us / 1800000000) AS BIGINT) * 1800 AS window_start,
       CAST(floor(event_us / 1800000000) AS BIGINT) * 1800 + 1800 AS window_end, count(*) AS count
FROM ({enriched_messages})
WHERE event_us IS NOT NULL AND source = 'public_dataset'
GROUP BY ALL
