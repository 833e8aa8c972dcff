"""Operators that prepare a text corpus for training a language model.

Each operator takes and returns DataFrames; ``queries`` applies them to the tables in a data directory. Nothing
else in payloom depends on this package.
"""
