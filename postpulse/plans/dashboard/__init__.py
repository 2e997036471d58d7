"""Dashboard panel jobs."""
