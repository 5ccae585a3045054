-- Frames without a usable event time, with the reason.
SELECT "partition", "offset",
       CASE WHEN t IS NULL OR octet_length(value) = 0 THEN 'no_value'
            WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'not_object'
            ELSE 'no_event_time' END AS reason,
       t AS value_text
FROM (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS j
  FROM (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS t FROM messages)
)
WHERE t IS NULL OR octet_length(value) = 0 OR coalesce(json_type(j), '') <> 'OBJECT'
   OR coalesce(json_type(CASE WHEN json_type(j) = 'OBJECT' THEN j END, '$.timestamp'), 'NULL')
      NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
