"""Operators that turn a raw text corpus into training data for language models.

Each operator has its own module and takes and returns DataFrames. ``jobs`` applies them to a directory
of tables. Nothing else in the library imports this package; see README.md in this directory.
"""
