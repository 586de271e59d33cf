"""Structured Streaming jobs. Each resumes after a restart without losing or duplicating rows.

Every job takes a trigger ``interval``. If set, e.g. to ``"30 seconds"``, the job keeps running and
returns its active query. Otherwise it processes all available data and returns when finished.
"""
