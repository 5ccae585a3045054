-- The 20 most frequent content terms per 10-minute window, ties by word.
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, words, count
FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, words) AS rank
  FROM ({content_terms})
)
WHERE rank <= 20
