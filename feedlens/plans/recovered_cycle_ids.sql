-- The latest response of the message's feed at or before the time it carries.
SELECT m.message_id, m.source, m."timestamp",
       (SELECT max({'at': r.fetched_at, 'cycle': r.cycle_id}) FROM responses r
        WHERE r.feed = CASE WHEN m.source = 'hackernews' THEN 'hackernews_item' ELSE m.source END
          AND r.fetched_at <= m."timestamp").cycle AS cycle_id
FROM (
  SELECT message_id,
    CASE json_type(j, '$.source') WHEN 'VARCHAR' THEN json_extract_string(j, '$.source') END AS source,
    CASE WHEN json_type(j, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(j, '$.timestamp') AS DOUBLE) END AS "timestamp"
  FROM (
    SELECT message_id, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM cycle_messages WHERE cycle_id IS NULL
  )
) m
