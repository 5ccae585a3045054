-- Records of the four API feeds together.
{ingest}
SELECT * FROM api
