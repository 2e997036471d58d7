"""Structured Streaming queries that can be stopped and resumed at any point."""
