"""Readers and writers: landed tables, the message topic, the Parquet archive."""
