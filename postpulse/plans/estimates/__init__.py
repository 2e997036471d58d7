"""Approximate analytics based on sketches."""
