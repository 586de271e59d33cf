"""Retail jobs and reports built from the generic operators.

Each subpackage has a ``queries`` module and a ``sql`` module. The ``queries`` functions take
``(spark, data_dir)``, run one job over an archive of raw inputs and return its result. The ``sql``
module holds the equivalent DuckDB queries, which the tests use as a reference.
"""
