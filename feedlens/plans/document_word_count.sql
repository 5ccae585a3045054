-- Words of every document text split at single spaces, trailing empty pieces dropped.
SELECT word, count(*) AS count
FROM (
  SELECT unnest(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []
                     ELSE string_split(rtrim(text, ' '), ' ') END) AS word
  FROM documents WHERE text IS NOT NULL
)
GROUP BY word
