-- Messages, value bytes and offset range per partition and broker minute.
SELECT "partition", CAST(date_trunc('minute', "timestamp") AS TIMESTAMP) AS minute_start,
       count(*) AS messages, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM messages
GROUP BY ALL
