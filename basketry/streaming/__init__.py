"""Incremental ingest and continuously maintained baskets and metrics."""
