-- Per source: frames, distinct values, frames repeating an earlier value, most deliveries of one value.
SELECT source, sum(n) AS frames, count(*) AS distinct_values, sum(n - 1) AS redelivered, max(n) AS max_deliveries
FROM (
  SELECT e.source, m.value, count(*) AS n
  FROM messages m
  JOIN ({enriched_messages}) e ON e."partition" = m."partition" AND e."offset" = m."offset"
  WHERE m.value IS NOT NULL
  GROUP BY e.source, m.value
)
GROUP BY source
