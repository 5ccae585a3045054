-- Decoded records with processing time, latency and event time.
SELECT "partition", "offset", source, title, content, "timestamp", producer_timestamp, dataset_url,
       processing_timestamp, latency_seconds, event_time
FROM ({enriched_messages})
