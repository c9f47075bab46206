"""Operators that turn a raw corpus into training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to a directory of tables.
"""
