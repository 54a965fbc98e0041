"""Operators for preparing large text corpora, and the queries that apply
them to the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.

Each operator takes DataFrames and returns a DataFrame.  Where text has to be
scanned outside SQL functions, Spark hands Arrow batches to NumPy code that
works on a few megabytes at a time.
"""
