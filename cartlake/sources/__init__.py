"""Readers for databases, delivered files and event streams."""
