-- Usable responses, one per response id.
{ingest}
SELECT * FROM usable
