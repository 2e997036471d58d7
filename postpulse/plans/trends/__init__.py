"""Emotion, term and engagement trends."""
