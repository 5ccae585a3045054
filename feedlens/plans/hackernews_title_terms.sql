-- Title tokens (single-space split, case kept, 4+ code points) of source hackernews per 15-minute window.
SELECT title_words, window_start, window_start + 900 AS window_end, count(*) AS count
FROM (
  SELECT CAST(floor(event_us / 900000000) AS BIGINT) * 900 AS window_start,
         unnest(string_split(title, ' ')) AS title_words
  FROM ({enriched_messages})
  WHERE event_us IS NOT NULL AND source = 'hackernews' AND title IS NOT NULL
)
WHERE length(title_words) > 3
GROUP BY ALL
ORDER BY count DESC, window_start, title_words
