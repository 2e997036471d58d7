"""Test data, plain-Python reference implementations of the jobs, and result comparison helpers."""
