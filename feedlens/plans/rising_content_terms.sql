-- Content terms with count >= 5 and >= 3 times their count in the previous 10-minute window.
SELECT c.window_start, c.window_end, c.words, c.count, coalesce(p.count, 0) AS prev_count
FROM ({content_terms}) c
LEFT JOIN ({content_terms}) p ON p.window_start = c.window_start - 600 AND p.words = c.words
WHERE c.count >= 5 AND c.count >= 3 * coalesce(p.count, 0)
