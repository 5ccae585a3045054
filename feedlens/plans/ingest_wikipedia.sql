-- Wikipedia recent changes of usable responses as records.
{ingest}
SELECT * FROM wiki
