"""Readers and writers: landed tables, CSV feeds, curated Parquet and work folders."""
