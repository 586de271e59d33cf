"""Cartlake: a retailer's bronze, silver and gold layers as PySpark jobs."""

__version__ = "0.1.0"
