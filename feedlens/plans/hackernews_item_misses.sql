-- Per story-list response: listed, found, failed, never landed, ignored item rows.
{ingest}
SELECT l.response_id, l.cycle_id, CAST(least(20, json_array_length(l.arr)) AS INTEGER) AS listed,
       CAST(coalesce(m.found, 0) AS INTEGER) AS found, CAST(coalesce(m.failed, 0) AS INTEGER) AS failed,
       CAST(coalesce(m.not_landed, 0) AS INTEGER) AS not_landed,
       CAST((SELECT count(*) FROM usable u WHERE u.feed = 'hackernews_item' AND u.cycle_id = l.cycle_id
              AND (u.item_id IS NULL OR u.item_id NOT IN (
                SELECT p.item_id FROM hn_pos p WHERE p.response_id = l.response_id AND p.item_id IS NOT NULL)))
            AS INTEGER) AS ignored
FROM hn_list l
LEFT JOIN (
  SELECT response_id,
         count(*) FILTER (WHERE item_response_id IS NOT NULL AND status = 200) AS found,
         count(*) FILTER (WHERE item_response_id IS NOT NULL AND status IS DISTINCT FROM 200) AS failed,
         count(*) FILTER (WHERE item_response_id IS NULL) AS not_landed
  FROM hn_match GROUP BY response_id
) m ON m.response_id = l.response_id
