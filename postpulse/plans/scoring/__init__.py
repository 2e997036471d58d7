"""Emotion scoring and model monitoring."""
