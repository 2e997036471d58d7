"""Ingestion of polled submissions into event sinks."""
