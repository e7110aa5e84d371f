"""Operators that prepare a corpus for training language models.

Each operator takes and returns DataFrames. ``queries`` applies them to stored tables. Nothing else in the
library depends on this package.
"""
