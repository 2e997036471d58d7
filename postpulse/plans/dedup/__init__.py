"""Deduplication, seen-key state and repost analysis."""
