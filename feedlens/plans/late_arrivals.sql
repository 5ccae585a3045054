-- Records more than 10 minutes behind the largest event time of strictly earlier frames.
SELECT source, count(*) AS records, count(*) FILTER (WHERE wm - event_us > 600000000) AS late,
       max((wm - event_us) / 1000000.0) FILTER (WHERE wm - event_us > 600000000) AS max_lag_seconds
FROM (
  SELECT source, event_us,
         max(event_us) OVER (ORDER BY epoch_us(broker_time)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ({enriched_messages})
  WHERE event_us IS NOT NULL
)
GROUP BY source
