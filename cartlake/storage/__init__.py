"""Atomically published Parquet tables and shared scratch space."""
