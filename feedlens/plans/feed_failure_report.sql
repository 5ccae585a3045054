-- Responses (story items aside) that gave no record, with the first reason.
{ingest}
SELECT d.response_id, d.cycle_id, d.feed,
  CASE WHEN d.status IS NULL THEN 'timeout'
       WHEN d.status >= 400 THEN 'http_error'
       WHEN d.feed NOT IN (SELECT feed FROM feeds WHERE enabled) THEN 'unknown_feed'
       WHEN d.feed IN ('news_api', 'reddit', 'wikipedia', 'hackernews') AND NOT coalesce(json_valid(d.body), false) THEN 'bad_json'
       WHEN d.response_id IN (
         SELECT response_id FROM news_e
         WHERE NOT coalesce(json_type(e) = 'OBJECT' AND json_exists(e, '$.title') AND json_exists(e, '$.description'), false)
         UNION SELECT response_id FROM reddit_e
         WHERE NOT coalesce(json_type(e) = 'OBJECT' AND json_exists(e, '$.title') AND json_exists(e, '$.selftext'), false)
         UNION SELECT response_id FROM wiki_e
         WHERE NOT coalesce(json_type(e) = 'OBJECT' AND json_exists(e, '$.title'), false)) THEN 'missing_key'
       WHEN d.response_id IN (SELECT response_id FROM hn_bad) THEN 'bad_item'
       ELSE 'empty' END AS reason
FROM dedup d
WHERE d.feed <> 'hackernews_item'
  AND d.response_id NOT IN (SELECT response_id FROM api UNION SELECT response_id FROM csv)
