"""Readers and writers for tables, archives, topics and databases."""
