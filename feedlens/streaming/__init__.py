"""Structured Streaming ingest of landed post files into the day-partitioned post store."""
