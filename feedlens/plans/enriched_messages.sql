-- Every topic frame decoded to the six record fields and enriched with the
-- processing clock 1773014400; the base of the message checks.
SELECT "partition", "offset", broker_time, source, title, content, "timestamp",
       producer_timestamp, dataset_url,
       CAST(1773014400 AS BIGINT) AS processing_timestamp,
       1773014400 - producer_timestamp AS latency_seconds,
       CASE WHEN "timestamp" IS NOT NULL
            THEN make_timestamp(CAST(trunc("timestamp" * 1000000) AS BIGINT)) END AS event_time,
       CASE WHEN "timestamp" IS NOT NULL
            THEN CAST(trunc("timestamp" * 1000000) AS BIGINT) END AS event_us
FROM (
  SELECT "partition", "offset", broker_time,
    CASE WHEN is_obj THEN CASE json_type(v, '$.source') WHEN 'VARCHAR' THEN json_extract_string(v, '$.source')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.source') AS VARCHAR) END END AS source,
    CASE WHEN is_obj THEN CASE json_type(v, '$.title') WHEN 'VARCHAR' THEN json_extract_string(v, '$.title')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.title') AS VARCHAR) END END AS title,
    CASE WHEN is_obj THEN CASE json_type(v, '$.content') WHEN 'VARCHAR' THEN json_extract_string(v, '$.content')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.content') AS VARCHAR) END END AS content,
    CASE WHEN is_obj AND json_type(v, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract_string(v, '$.timestamp') AS DOUBLE) END AS "timestamp",
    CASE WHEN is_obj AND json_type(v, '$.producer_timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract_string(v, '$.producer_timestamp') AS DOUBLE) END AS producer_timestamp,
    CASE WHEN is_obj THEN CASE json_type(v, '$.dataset_url') WHEN 'VARCHAR' THEN json_extract_string(v, '$.dataset_url')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.dataset_url') AS VARCHAR) END END AS dataset_url
  FROM (
    SELECT "partition", "offset", broker_time, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS v,
           coalesce(json_type(j) = 'OBJECT', false) AS is_obj
    FROM (
      SELECT "partition", "offset", "timestamp" AS broker_time,
             CASE WHEN json_valid(t) THEN t END AS j
      FROM (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS t FROM messages)
    )
  )
)
