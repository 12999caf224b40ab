"""Readers and writers: Parquet tables, uploads, CSV exports, topics and transactional stores."""
