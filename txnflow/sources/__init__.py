"""Readers: Parquet tables, topic dumps, Kafka, batch CSV folders and snapshots."""
