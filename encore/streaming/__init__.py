"""Structured Streaming jobs that keep the raw zone, the clean table and
derived tables current as files and responses land."""
