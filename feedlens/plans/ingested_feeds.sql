-- Shared WITH clause: usable responses and the normalised records of each feed.
WITH dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY response_id) AS rn FROM responses)
  WHERE rn = 1
),
usable AS (
  SELECT response_id, cycle_id, feed, url, item_id, status, fetched_at, body FROM dedup
  WHERE feed IN (SELECT feed FROM feeds WHERE enabled)
    AND (feed = 'hackernews_item'
         OR (status IS NOT NULL AND status < 400 AND body IS NOT NULL
             AND (feed NOT IN ('news_api', 'reddit', 'wikipedia', 'hackernews') OR json_valid(body))))
),
docs AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM usable
),
news_list AS (
  SELECT response_id, cycle_id, fetched_at, json_extract(j, '$.articles') AS arr
  FROM docs WHERE feed = 'news_api' AND json_type(j) = 'OBJECT' AND json_type(j, '$.articles') = 'ARRAY'
),
news_e AS (
  SELECT response_id, cycle_id, fetched_at, i AS pos, json_extract(arr, '$[' || i || ']') AS e
  FROM news_list, range(0, CAST(json_array_length(arr) AS BIGINT)) t(i)
),
news AS (
  SELECT response_id, cycle_id, CAST(pos AS INTEGER) AS pos, 'news_api' AS source,
         json_extract_string(e, '$.title') AS title, json_extract_string(e, '$.description') AS content,
         fetched_at AS "timestamp", CAST(NULL AS VARCHAR) AS dataset_url
  FROM news_e WHERE response_id NOT IN (
    SELECT response_id FROM news_e
    WHERE NOT coalesce(json_type(e) = 'OBJECT' AND json_exists(e, '$.title') AND json_exists(e, '$.description'), false))
),
reddit_list AS (
  SELECT response_id, cycle_id, fetched_at, json_extract(j, '$.data.children') AS arr
  FROM docs WHERE feed = 'reddit' AND json_type(j) = 'OBJECT' AND json_type(j, '$.data.children') = 'ARRAY'
),
reddit_e AS (
  SELECT response_id, cycle_id, fetched_at, i AS pos, json_extract(arr, '$[' || i || '].data') AS e
  FROM reddit_list, range(0, CAST(json_array_length(arr) AS BIGINT)) t(i)
),
reddit AS (
  SELECT response_id, cycle_id, CAST(pos AS INTEGER) AS pos, 'reddit' AS source,
         json_extract_string(e, '$.title') AS title, json_extract_string(e, '$.selftext') AS content,
         fetched_at AS "timestamp", CAST(NULL AS VARCHAR) AS dataset_url
  FROM reddit_e WHERE response_id NOT IN (
    SELECT response_id FROM reddit_e
    WHERE NOT coalesce(json_type(e) = 'OBJECT' AND json_exists(e, '$.title') AND json_exists(e, '$.selftext'), false))
),
wiki_list AS (
  SELECT response_id, cycle_id, fetched_at, json_extract(j, '$.query.recentchanges') AS arr
  FROM docs WHERE feed = 'wikipedia' AND json_type(j) = 'OBJECT' AND json_type(j, '$.query.recentchanges') = 'ARRAY'
),
wiki_e AS (
  SELECT response_id, cycle_id, fetched_at, i AS pos, json_extract(arr, '$[' || i || ']') AS e
  FROM wiki_list, range(0, CAST(json_array_length(arr) AS BIGINT)) t(i)
),
wiki AS (
  SELECT response_id, cycle_id, CAST(pos AS INTEGER) AS pos, 'wikipedia' AS source,
         json_extract_string(e, '$.title') AS title,
         CASE WHEN json_exists(e, '$.comment') THEN json_extract_string(e, '$.comment') ELSE '' END AS content,
         fetched_at AS "timestamp", CAST(NULL AS VARCHAR) AS dataset_url
  FROM wiki_e WHERE response_id NOT IN (
    SELECT response_id FROM wiki_e
    WHERE NOT coalesce(json_type(e) = 'OBJECT' AND json_exists(e, '$.title'), false))
),
hn_list AS (
  SELECT response_id, cycle_id, j AS arr FROM docs WHERE feed = 'hackernews' AND json_type(j) = 'ARRAY'
),
hn_pos AS (
  SELECT response_id, cycle_id, i AS pos, TRY_CAST(json_extract_string(arr, '$[' || i || ']') AS BIGINT) AS item_id
  FROM hn_list, range(0, CAST(least(20, json_array_length(arr)) AS BIGINT)) t(i)
),
hn_items AS (
  SELECT * FROM (
    SELECT cycle_id, item_id, response_id AS item_response_id, status, fetched_at,
           CASE WHEN json_valid(body) THEN body END AS ij,
           row_number() OVER (PARTITION BY cycle_id, item_id ORDER BY response_id) AS rn
    FROM usable WHERE feed = 'hackernews_item')
  WHERE rn = 1
),
hn_match AS (
  SELECT p.response_id, p.cycle_id, p.pos, p.item_id, i.item_response_id, i.status, i.fetched_at, i.ij
  FROM hn_pos p LEFT JOIN hn_items i ON i.cycle_id = p.cycle_id AND i.item_id = p.item_id
),
hn_bad AS (
  SELECT DISTINCT response_id FROM hn_match WHERE status = 200 AND coalesce(json_type(ij), '') <> 'OBJECT'
),
hackernews AS (
  SELECT response_id, cycle_id, CAST(pos AS INTEGER) AS pos, 'hackernews' AS source,
         CASE WHEN json_exists(ij, '$.title') THEN json_extract_string(ij, '$.title') ELSE '' END AS title,
         CASE WHEN json_exists(ij, '$.text') THEN json_extract_string(ij, '$.text') ELSE '' END AS content,
         fetched_at AS "timestamp", CAST(NULL AS VARCHAR) AS dataset_url
  FROM hn_match WHERE status = 200 AND response_id NOT IN (SELECT response_id FROM hn_bad)
),
csv_doc AS (
  SELECT response_id, cycle_id, url, fetched_at,
         string_split(regexp_replace(body,
           '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g'), chr(10)) AS lines
  FROM usable WHERE feed = 'public_dataset'
),
csv_rows AS (
  SELECT response_id, cycle_id, url, fetched_at, i AS pos, string_split(lines[1], ',') AS hdr,
         string_split(lines[i + 1], ',') AS vals
  FROM csv_doc, range(1, CAST(len(lines) AS BIGINT)) t(i)
),
csv_kv AS (
  SELECT response_id, pos, hdr[k] AS name, min(k) AS first_k, max(k) AS last_k, any_value(vals) AS vals
  FROM (SELECT * FROM csv_rows WHERE len(vals) = len(hdr)), range(1, CAST(len(hdr) + 1 AS BIGINT)) t(k)
  GROUP BY response_id, pos, hdr[k]
),
csv_obj AS (
  SELECT response_id, pos,
         '{' || string_agg(to_json(name)::VARCHAR || ':' || to_json(vals[last_k])::VARCHAR, ',' ORDER BY first_k) || '}' AS content
  FROM csv_kv GROUP BY response_id, pos
),
csv AS (
  SELECT r.response_id, r.cycle_id, CAST(r.pos AS INTEGER) AS pos, 'public_dataset' AS source,
         CAST(NULL AS VARCHAR) AS title, o.content, r.fetched_at AS "timestamp", r.url AS dataset_url
  FROM csv_rows r JOIN csv_obj o ON o.response_id = r.response_id AND o.pos = r.pos
),
api AS (
  SELECT * FROM news UNION ALL SELECT * FROM reddit UNION ALL SELECT * FROM wiki UNION ALL SELECT * FROM hackernews
),
api_counts AS (
  SELECT cycle_id, count(*) AS n FROM api GROUP BY cycle_id
),
filled AS (
  SELECT * FROM api
  UNION ALL
  SELECT * FROM csv WHERE cycle_id NOT IN (SELECT cycle_id FROM api_counts WHERE n >= 10)
)
