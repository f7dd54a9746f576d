"""Structured Streaming jobs for the certificate logs and the live zone feed."""
