-- Reddit posts of usable listings as records.
{ingest}
SELECT * FROM reddit
