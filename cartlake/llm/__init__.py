"""Operators that turn a raw text corpus into training data for language models.

The input is a DataFrame of *documents* with an integer ``doc_id`` and a string ``text``. Every
operator returns one row per input row and passes other columns through, regardless of their names.
An output column replaces an input column of the same name. Empty input produces an empty result.
"""
