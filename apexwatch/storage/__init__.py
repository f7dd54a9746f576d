"""Parquet output tables and the job run ledger."""
