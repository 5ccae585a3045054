-- Well-formed CSV lines as header -> value records.
{ingest}
SELECT * FROM csv
