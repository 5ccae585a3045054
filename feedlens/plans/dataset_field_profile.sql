-- Per dataset URL and member name of object contents: records with it, empty values, distinct values.
SELECT dataset_url, field, count(*) AS records,
       count(*) FILTER (WHERE value_text = '') AS empty,
       count(DISTINCT value_text) AS distinct_values
FROM (
  SELECT r.dataset_url, m.key AS field,
         CASE json_type(m.value) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(m.value, '$')
              ELSE CAST(m.value AS VARCHAR) END AS value_text
  FROM (
    SELECT dataset_url, CASE WHEN json_valid(content) THEN content END AS j
    FROM ({enriched_messages})
    WHERE source = 'public_dataset'
  ) r, json_each(r.j) m
  WHERE json_type(r.j) = 'OBJECT'
)
GROUP BY dataset_url, field
