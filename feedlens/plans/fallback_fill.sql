-- API records plus CSV records of cycles with fewer than 10 API records.
{ingest}
SELECT * FROM filled
