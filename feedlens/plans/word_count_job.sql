-- Words of every corpus line split at single spaces, trailing empty pieces dropped.
SELECT word, count(*) AS count
FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM corpus_lines WHERE line IS NOT NULL
)
GROUP BY word
