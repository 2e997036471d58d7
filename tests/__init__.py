"""Tests for the postpulse library."""
