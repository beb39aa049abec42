"""Spark SQL expression builders.

Each function takes SQL expressions and returns one for use in ``selectExpr``, ``where`` or ``expr``.
The expressions use only built-in functions, so they run in the JVM on both batch and streaming DataFrames.
"""
