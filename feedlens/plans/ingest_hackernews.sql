-- First 20 listed stories found with status 200, as records.
{ingest}
SELECT * FROM hackernews
