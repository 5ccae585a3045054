-- Per-source 5-minute statistics over the archive, where an empty source reads back as null.
SELECT window_start, window_start + 300 AS window_end, source,
       count(*) AS record_count, avg(latency_seconds) AS avg_latency,
       avg(len) AS avg_content_length, max(len) AS max_content_length, min(len) AS min_content_length
FROM (
  SELECT CAST(floor(event_us / 300000000) AS BIGINT) * 300 AS window_start, nullif(source, '') AS source,
         latency_seconds, CAST(coalesce(length(content), 0) AS BIGINT) AS len
  FROM ({enriched_messages})
  WHERE event_us IS NOT NULL
)
GROUP BY window_start, source
