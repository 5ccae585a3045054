-- Each source's share of the records of its 5-minute window.
SELECT window_start, window_start + 300 AS window_end, source, record_count,
       record_count / sum(record_count) OVER (PARTITION BY window_start) AS share
FROM (
  SELECT CAST(floor(event_us / 300000000) AS BIGINT) * 300 AS window_start, source, count(*) AS record_count
  FROM ({enriched_messages})
  WHERE event_us IS NOT NULL
  GROUP BY ALL
)
