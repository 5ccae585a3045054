-- Lower-cased content words (ASCII white space runs) of 4+ code points, no stop words,
-- counted per 10-minute window.
SELECT window_start, window_start + 600 AS window_end, words, count(*) AS count
FROM (
  SELECT CAST(floor(event_us / 600000000) AS BIGINT) * 600 AS window_start,
         unnest(string_split_regex(lower(content), '[ \t\n\x0B\f\r]+')) AS words
  FROM ({enriched_messages})
  WHERE event_us IS NOT NULL AND content IS NOT NULL AND length(content) > 0
)
WHERE length(words) > 3 AND words NOT IN ('this', 'that', 'with', 'from', 'have', 'your', 'the', 'and', 'for')
GROUP BY ALL
ORDER BY window_start, count DESC, words
