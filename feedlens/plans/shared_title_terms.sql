-- Title words (4+ code points) used by at least two API sources in one 15-minute window.
SELECT window_start, window_start + 900 AS window_end, title_words,
       CAST(count(DISTINCT source) AS INTEGER) AS sources, count(*) AS count
FROM (
  SELECT CAST(floor(event_us / 900000000) AS BIGINT) * 900 AS window_start, source,
         unnest(string_split(title, ' ')) AS title_words
  FROM ({enriched_messages})
  WHERE event_us IS NOT NULL AND title IS NOT NULL
    AND source IN ('news_api', 'reddit', 'wikipedia', 'hackernews')
)
WHERE length(title_words) > 3
GROUP BY window_start, title_words
HAVING count(DISTINCT source) >= 2
