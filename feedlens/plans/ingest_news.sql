-- News articles of usable responses as records.
{ingest}
SELECT * FROM news
