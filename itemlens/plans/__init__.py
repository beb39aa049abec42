"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module contains unoptimized DuckDB reference queries for the
corresponding jobs; the tests compare their results.
"""
