"""Loading and maintaining the posts table."""
