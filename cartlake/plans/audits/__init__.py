"""Audits: source-to-gold reconciliation of row counts and amounts, and data profiling."""
