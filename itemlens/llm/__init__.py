"""Operators that prepare a text corpus for training a language model.

Each module implements one DataFrame transformation; ``jobs`` applies them to the tables in a
data directory. Nothing else in the library depends on this package.
"""
