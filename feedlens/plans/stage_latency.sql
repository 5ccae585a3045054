-- Per source delays between fetch, send and broker append.
SELECT source, count(*) AS records,
       avg(producer_timestamp - "timestamp") AS avg_fetch_to_send,
       max(producer_timestamp - "timestamp") AS max_fetch_to_send,
       count(*) FILTER (WHERE producer_timestamp - "timestamp" < 0) AS clock_back,
       count(*) FILTER (WHERE producer_timestamp - "timestamp" > 600) AS stalled,
       avg(epoch_us(broker_time) / 1000000.0 - producer_timestamp) AS avg_send_to_broker
FROM ({enriched_messages})
WHERE coalesce(source, title, content, dataset_url) IS NOT NULL
   OR "timestamp" IS NOT NULL OR producer_timestamp IS NOT NULL
GROUP BY source
