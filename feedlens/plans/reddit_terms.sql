-- Words of reddit title || ' ' || content (null if either is null), 4+ code points,
-- per 15-minute window.
SELECT words, window_start, window_start + 900 AS window_end, count(*) AS count
FROM (
  SELECT CAST(floor(event_us / 900000000) AS BIGINT) * 900 AS window_start,
         unnest(string_split(title || ' ' || content, ' ')) AS words
  FROM ({enriched_messages})
  WHERE event_us IS NOT NULL AND source = 'reddit' AND title IS NOT NULL AND content IS NOT NULL
)
WHERE length(words) > 3
GROUP BY ALL
ORDER BY count DESC, window_start, words
