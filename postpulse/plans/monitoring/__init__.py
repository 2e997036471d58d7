"""Collector and polling health monitoring."""
