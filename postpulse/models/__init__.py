"""Emotion scorers and models trained on the posts table."""
