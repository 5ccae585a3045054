-- One archived row per topic frame, keyed by partition and offset; empty source as null.
SELECT "partition", "offset", nullif(source, '') AS source, title, content, "timestamp", producer_timestamp,
       dataset_url, processing_timestamp, latency_seconds, event_time
FROM ({enriched_messages})
