-- Partition, offset and the six decoded record fields of every frame.
SELECT "partition", "offset", source, title, content, "timestamp", producer_timestamp, dataset_url
FROM ({enriched_messages})
