-- One row per version of a story's text, from all records at once.
SELECT source, title, version, content, valid_from,
       lead(valid_from) OVER (PARTITION BY source, title ORDER BY version) AS valid_to, sightings
FROM (
  SELECT source, title, CAST(version AS BIGINT) AS version, any_value(content) AS content,
         min(event_time) AS valid_from, count(*) AS sightings
  FROM (
    SELECT *, sum(changes) OVER (PARTITION BY source, title ORDER BY event_us, "partition", "offset") AS version
    FROM (
      SELECT *, CASE WHEN row_number() OVER story = 1 OR content IS DISTINCT FROM lag(content) OVER story THEN 1 ELSE 0 END AS changes
      FROM ({enriched_messages}) WHERE event_time IS NOT NULL AND title IS NOT NULL
      WINDOW story AS (PARTITION BY source, title ORDER BY event_us, "partition", "offset")
    )
  )
  GROUP BY source, title, version
)
