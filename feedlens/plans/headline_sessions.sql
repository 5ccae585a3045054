-- Unbroken stretches of a title's records, at most 15 minutes between neighbours.
SELECT title, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS records, count(DISTINCT source) AS sources
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY title ORDER BY event_us, "partition", "offset") AS session
  FROM (
    SELECT *, CASE WHEN event_us - lag(event_us) OVER (PARTITION BY title ORDER BY event_us, "partition", "offset") <= 900000000
                   THEN 0 ELSE 1 END AS opens
    FROM ({enriched_messages}) WHERE event_time IS NOT NULL AND title IS NOT NULL
  )
)
GROUP BY title, session
