"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the stored tables.
Nothing else in the library depends on this package.
"""
