-- Enriched records as the Parquet archive returns them: an empty source reads back as null.
SELECT nullif(source, '') AS source, title, content, "timestamp", producer_timestamp, dataset_url,
       processing_timestamp, latency_seconds, event_time
FROM ({enriched_messages})
