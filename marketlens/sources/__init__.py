"""Readers and writers: Parquet tables, the polled feed, the message topic and
the document collections."""
