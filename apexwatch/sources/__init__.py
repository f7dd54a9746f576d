"""Readers for raw feeds stored as landing zone files or archived tables."""
