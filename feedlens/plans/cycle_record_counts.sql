-- Per cycle: API and CSV records, fallback, candidates and the number sent.
{ingest}
SELECT c.cycle_id, coalesce(a.n, 0) AS api_records, coalesce(s.n, 0) AS csv_records,
       coalesce(a.n, 0) < 10 AS fallback,
       coalesce(a.n, 0) + CASE WHEN coalesce(a.n, 0) < 10 THEN coalesce(s.n, 0) ELSE 0 END AS candidates,
       least(50, coalesce(a.n, 0) + CASE WHEN coalesce(a.n, 0) < 10 THEN coalesce(s.n, 0) ELSE 0 END) AS sent
FROM (SELECT DISTINCT cycle_id FROM responses) c
LEFT JOIN api_counts a ON a.cycle_id = c.cycle_id
LEFT JOIN (SELECT cycle_id, count(*) AS n FROM csv GROUP BY cycle_id) s ON s.cycle_id = c.cycle_id
