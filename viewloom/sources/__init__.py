"""Readers and writers for the raw exports and the tables between jobs."""
