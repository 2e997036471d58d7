"""Models trained on the posts table."""
