-- First message of each polling cycle within six hours of its first fetch.
SELECT s.cycle_id, make_timestamp(started) AS started_at, make_timestamp(min(m.sent)) AS first_message_at,
       (min(m.sent) - started) / 1000000 AS delay_seconds
FROM (SELECT cycle_id, min(CAST(trunc(fetched_at * 1000000) AS BIGINT)) AS started FROM responses GROUP BY cycle_id) s
LEFT JOIN (SELECT cycle_id, epoch_us("timestamp") AS sent FROM cycle_messages) m
  ON m.cycle_id = s.cycle_id AND m.sent BETWEEN started AND started + 21600000000
GROUP BY s.cycle_id, started
