"""DataFrame -> DataFrame transformations: codec, ingestion, analytics."""
